"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, with all their columns.
Its result is stored before the next begins, so a run that stopped is taken up at
the stage where it did. What a stage stored for itself is deleted at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import decontamination, jaccard, packing, quality, repeats
from tiffin.llm.storage import is_complete, resumed, shared_root
from tiffin.sources.tables import input_state


def _resized(documents: DataFrame) -> DataFrame:
    """Documents with ``n_chars``, if they have it, brought in line with their texts."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(kind))


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the labelled ones, takes for poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.trained_on(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    return jaccard.one_of_each_group(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier text holds too."""
    return _resized(repeats.remove_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that mostly consist of them."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _resized(decontamination.remove_benchmark(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return packing.pack(docs)


STAGES = [
    ("quality", reject_poor_text),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    A run that stopped is taken up if the input files are the same; after one that
    came to its end, all stages run anew.
    """
    state = input_state(spark, sf_dir, ["documents", "labels", "benchmark"])
    paths = [f"{i}-{name.replace(' ', '-')}" for i, (name, _) in enumerate(STAGES)]
    number = 0
    while is_complete(f"{shared_root(spark)}/corpus-{state}/{number}/{paths[-1]}"):
        number += 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for (_, stage), path in zip(STAGES, paths, strict=True):
        make = lambda stage=stage, docs=docs: stage(spark, docs, sf_dir)
        docs = resumed(make, spark, f"{shared_root(spark)}/corpus-{state}/{number}/{path}")
    return docs
