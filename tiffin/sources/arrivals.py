"""Which files of a table are new since the last run.

A log below the table's store lists every file that was handed on, with its size
and time. As long as these files are as they were, further ones are later arrivals
of the same generation. Once one of them has been replaced or removed, what was
derived from it can't be mended, so a new generation starts with all files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.schemas import RAW_SCHEMAS
from tiffin.sources.tables import table_path

_LOG = "generation int, arrival int, path string, length long, modified timestamp"


@dataclass(frozen=True)
class Arrivals:
    """The current generation, and the files of each of its arrivals."""

    generation: int
    files: dict[int, list[str]]

    def read(self, spark: SparkSession, name: str) -> dict[int, DataFrame]:
        """The raw rows of each arrival of table ``name``."""
        return {n: spark.read.schema(RAW_SCHEMAS[name]).parquet(*paths) for n, paths in self.files.items()}


def arrivals(spark: SparkSession, folder: str, name: str, log: str) -> Arrivals:
    """Compare the files of a table with those in ``log``, and add new ones to it.

    Names, sizes and times are read, not the files. A run that stops after this
    finds the same arrivals again, so no file is passed over.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(folder, name))
    now = {(r.path, r.length, r.modified) for r in files.select("path", "length", F.col("modificationTime").alias("modified")).collect()}
    spark.createDataFrame([], _LOG).write.mode("ignore").parquet(f"{log}/start")
    known = spark.read.schema(_LOG).parquet(f"{log}/*").collect()
    generation = max((r.generation for r in known), default=0)
    seen = {(r.path, r.length, r.modified): r.arrival for r in known if r.generation == generation}
    if not seen.keys() <= now:
        generation, seen = generation + 1, {}
    new = sorted(now - seen.keys())
    if new:
        arrival = max(seen.values(), default=-1) + 1
        rows = [(generation, arrival, *file) for file in new]
        spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("overwrite").parquet(f"{log}/{generation}-{arrival}")
        seen.update(dict.fromkeys(new, arrival))
    found: dict[int, list[str]] = {}
    for file, arrival in sorted(seen.items()):
        found.setdefault(arrival, []).append(file[0])
    return Arrivals(generation, dict(sorted(found.items())))
