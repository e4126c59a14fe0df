"""Near copies by MinHash with tensored banding.

A table key joins one short band of each of two small collections. With ``BANDS``
bands in either, every document has the square of that number of keys, while its
minima are computed for twice the number of bands only.

A band that no other document has can't be part of a common key, so most documents
drop out before keys are formed. Documents that meet under a key are compared by
their whole sets of shingles. The most typical document of each key is compared with
all others, and only what that leaves in different groups is compared further, unless
too many shingles are known to differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.jaccard import components
from tiffin.llm.lookup import split_by_ids
from tiffin.llm.storage import stored
from tiffin.llm.words import grams, mix, word_blocks

SHINGLE = 4
PERCENT = 80
#: Minima per band, and bands per collection. Two documents of similarity s meet with a probability of
#: (1 - (1 - s ** ROWS) ** BANDS) ** 2: 0.9996 at 0.8.
ROWS, BANDS = 3, 12
_SEEDS = mix(np.arange(1, 2 * ROWS * BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_SKETCHES = "doc_id long, n_shingles long, digest long, check long, bands array<long>, parity array<long>"
_SETS = "doc_id long, shingles array<long>"


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes in order and without repeats, and where each text's begin."""
    parts = [np.unique(x) for x in np.split(hashes, first[1:-1])] if len(first) > 1 else []
    return np.concatenate([hashes[:0], *parts]), np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)])


def bands(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of 2 * BANDS hashes per text, each of ROWS minima; every text has a shingle."""
    out = np.zeros((len(first) - 1, 2 * BANDS), np.uint64)
    for i, seed in enumerate(_SEEDS):
        values = (shingles ^ seed) * np.uint64(0x9FB21C651E98DF25)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum.reduceat(values, first[:-1]) if len(values) else values
        out[:, i // ROWS] = mix(out[:, i // ROWS] + least)
    return out


def parities(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each of 512 parts of the hash space, whether a text has an odd number of shingles there, as bits in 8 numbers.

    Two sets differ by at least as many shingles as bits.
    """
    own = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cells = own * 512 + (mix(shingles) >> np.uint64(55)).astype(np.int64)
    odd = np.bincount(cells, minlength=512 * (len(first) - 1)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Per document: the number of its distinct shingles, two checksums of the set, its bands and its parities.

    A document without words has no bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches):
            shingles, first = _distinct(*grams(found, size))
            counts = np.diff(first)
            held = np.flatnonzero(counts)
            starts = np.append(first[:-1][held], len(shingles))
            sums = [np.zeros(len(counts), np.uint64) for _ in range(2)]
            if len(held):
                for out, x in zip(sums, (mix(shingles), mix(~shingles)), strict=True):
                    out[held] = np.add.reduceat(x, starts[:-1])
            values = bands(shingles, starts).view(np.int64).reshape(-1)
            ends = np.concatenate([[0], np.cumsum((counts > 0) * 2 * BANDS)])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(counts),
                    *(pa.array(x.view(np.int64)) for x in sums),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(first), dtype=np.int32) * 8), pa.array(parities(shingles, first))),
                ],
                names=["doc_id", "n_shingles", "digest", "check", "bands", "parity"],
            )

    return documents.select("doc_id", "text").mapInArrow(sketch, _SKETCHES)


def _meetings(sketched: DataFrame) -> DataFrame:
    """(key, doc_id, n, typical) for every table key that two documents or more have.

    ``typical`` adds up how many documents have each band of this one.
    """
    held = sketched.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("place", "value"))
    common = held.groupBy("place", "value").count().where("count > 1")
    left = held.join(common, ["place", "value"])
    per_document = left.groupBy("doc_id", "n").agg(
        F.collect_list(F.struct("place", "value")).alias("held"), F.sum("count").alias("typical")
    )
    pairs = F.expr(
        f"flatten(transform(filter(held, x -> x.place < {BANDS}), x -> transform(filter(held, y -> y.place >= {BANDS}), "
        "y -> xxhash64(x.place, x.value, y.place, y.value))))"
    )
    entries = stored(per_document.select("doc_id", "n", "typical", F.explode(pairs).alias("key")), "table-keys")
    met = entries.groupBy("key").count().where("count > 1").select("key")
    return entries.join(met, "key")


def _sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingles of the documents that ``ids`` names."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches):
            shingles, first = _distinct(*grams(found, size))
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), sets], names=["doc_id", "shingles"])

    among, _ = split_by_ids(documents.select("doc_id", "text"), ids)
    return among.join(ids, "doc_id", "left_semi").mapInArrow(collect, _SETS)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return pairs.join(a, "a").join(b, "b").where(similar).select("a", "b")


def _links(documents: DataFrame, sketched: DataFrame, size: int, percent: int) -> DataFrame:
    meetings = stored(_meetings(sketched), "meetings")
    sets = stored(_sets(documents, stored(meetings.select("doc_id").distinct(), "ids-that-met"), size), "sets-that-met")
    # Sets of too different sizes can't be similar.
    sized = f"100 * least(n, other.n) >= {percent} * greatest(n, other.n)"
    hub = F.max(F.struct("typical", (-F.col("doc_id")).alias("first"), "doc_id", "n")).alias("other")
    pairs = meetings.join(meetings.groupBy("key").agg(hub), "key").where("doc_id <> other.doc_id").where(sized)
    pairs = pairs.select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b"))
    found = stored(_confirmed(pairs.distinct(), sets, percent), "first-links")

    # Documents that are already in one group needn't be compared.
    labelled = meetings.select("key", "doc_id").join(components(found), "doc_id", "left")
    labelled = stored(labelled.select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("label")), "labelled-meetings")
    largest = labelled.groupBy("key", "label").count().groupBy("key").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")
    )
    about = sketched.select("doc_id", F.col("n_shingles").alias("n"), "parity")
    split = stored(labelled.join(largest.where("labels > 1"), "key").join(about, "doc_id"), "split-keys")
    differ = "aggregate(zip_with(parity, other.parity, (x, y) -> bit_count(x ^ y)), 0, (total, x) -> total + x)"
    near = f"{100 + percent} * {differ} <= {100 - percent} * (n + other.n)"
    others = split.select("key", F.struct("doc_id", "label", "n", "parity").alias("other"))
    pairs = split.where("label <> main").join(others, "key").where("label <> other.label").where(sized).where(near)
    pairs = pairs.select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b"))
    return found.unionAll(_confirmed(pairs.distinct(), sets, percent))


def near_copies(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: its number of distinct shingles, and the smallest id that it reaches by links.

    Two documents are linked if their intersection holds ``percent`` of their union,
    which whole sets confirm. Words are cut at ASCII white space, with A-Z
    lower-cased; a text of fewer than ``size`` words is one shingle. Texts without
    words, null ones too, are linked with nothing. Documents of equal sets are always
    linked; other links are found with the probability given at ``ROWS``. Texts are
    processed whole. ``doc_id`` is unique; other columns are ignored.
    """
    sketched = stored(sketches(documents, size), "sketches")
    full = sketched.where("n_shingles > 0")
    same = ["n_shingles", "digest", "check"]
    first = full.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(full.join(first, same).where("doc_id > first").select("doc_id", "first"), "copies")
    links = _links(documents, full.join(copies, "doc_id", "left_anti"), size, percent)
    reached = components(links.unionAll(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    found = sketched.select("doc_id", "n_shingles").join(reached, "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the documents table, and which document of each group stays."""
    groups = near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
