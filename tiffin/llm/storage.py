"""Files and tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a new folder in the shared one."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """URI of the folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder; on a cluster
    its absence is an error, since executors could not see each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = f"file://{tempfile.mkdtemp(prefix='tiffin-shared-')}"
        spark.conf.set("spark.checkpoint.dir", base)
    if "://" not in base and not base.startswith("file:"):
        base = f"file://{base}"
    return base.rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    if _made.tables:
        _made.tables[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Made(threading.local):
    """For each open ``temporary_tables`` of a thread, the tables stored in it."""

    def __init__(self):
        self.tables: list[list[str]] = []


_made = _Made()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Tables that are ``stored`` within are deleted at the end, so nothing may read them later."""
    _made.tables.append([])
    try:
        yield
    finally:
        for path in _made.tables.pop():
            files, folder = _located(path)
            files.delete_dir(folder)


def resumed(make: Callable[[], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` if it was written completely, else the one that ``make`` returns, written there."""
    if not is_complete(path):
        with temporary_tables():
            make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def is_complete(path: str) -> bool:
    files, folder = _located(path)
    return files.get_file_info(f"{folder}/_SUCCESS").type == fs.FileType.File


def open_output(folder: str, name: str):
    """A binary output stream for a new file of a shared folder."""
    files, path = _located(folder)
    files.create_dir(path, recursive=True)
    return files.open_output_stream(f"{path}/{name}", compression=None)


def open_input(folder: str, name: str):
    """A seekable binary input for a file of a shared folder."""
    files, path = _located(folder)
    return files.open_input_file(f"{path}/{name}")


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)
