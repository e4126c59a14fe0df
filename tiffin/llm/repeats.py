"""Removal of passages that occur earlier in the corpus, with a distributed suffix array.

A passage of 100 bytes is found through an anchor: of the 32-byte strings in it,
the one of the smallest hash. Neighbouring passages mostly share their anchor, so
only suffixes at anchors are sorted, each with the run of passages it stands for.
Splitters sampled from the suffixes deal them into buckets by their leading
bytes. Each bucket is sorted one key word after another, and a suffix equal to the
one before it is a repeat. A splitter is itself a suffix of the bucket before, so
the first suffix of a bucket is compared with the splitter.

Runs that share an anchor but differ elsewhere, at the edges of common passages,
are sorted again passage by passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.lookup import split_by_ids, with_unique_ids
from tiffin.llm.storage import stored
from tiffin.llm.words import BYTE_VALUES, mix, powers, row_blocks, text_bytes

PASSAGE = 100
ANCHOR = 32
KEYS = ("lead", "anchor", "digest", "doc_id", "place")
SUFFIXES = "lead long, anchor long, digest long, doc_id long, place long, bucket int"
#: ``place`` is 128 times the first byte of a run, plus its number of passages.
FOUND = "doc_id long, place long, repeated boolean"
SPANS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class _Hashes:
    """Hashes of the byte strings in a block of texts, from running sums."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(False, len(data)), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * powers(True, len(self.data) + 1)[start])

    def leading(self, start: np.ndarray) -> np.ndarray:
        """The eight bytes from each start, as numbers that sort like the bytes."""
        out = np.zeros(len(start), np.uint64)
        for i in range(8):
            out = (out << np.uint64(8)) | self.data[start + i]
        return _signed(out ^ np.uint64(1 << 63))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    held = 1
    while 2 * held <= width:
        x = np.minimum(x[:-held], x[held:])
        held *= 2
    return np.minimum(x[: len(x) - (width - held)], x[width - held :]) if width > held else x


def anchored_runs(data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray) -> list[np.ndarray]:
    """Key columns of the runs of passages that share an anchor."""
    if len(data) < PASSAGE:
        return [np.empty(0, np.int64)] * 5
    hashes, n = _Hashes(data), len(data) - ANCHOR + 1
    at = np.arange(n)
    grams = hashes.of(at, at + ANCHOR)
    # The leftmost of equal hashes wins: the choice depends on the passage alone.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (_least(ranked, PASSAGE - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))[: len(anchor)]
    inside = starts + PASSAGE <= offsets[text + 1]
    starts, anchor, text = starts[inside], anchor[inside], text[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    start, anchor, text = starts[first], anchor[first], text[first]
    digest = hashes.of(start, start + count - 1 + PASSAGE) ^ mix((anchor - start).astype(np.uint64) * np.uint64(128) + count.astype(np.uint64))
    place = (start - offsets[text]) * 128 + count
    return [hashes.leading(anchor), _signed(grams[anchor] >> np.uint64(32)), _signed(digest), doc_ids[text], place]


def single_passages(data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, places: list) -> list[np.ndarray]:
    """Key columns of each passage in the given runs; ``places`` lists each text's runs."""
    counts = np.array([len(x) if x is not None else 0 for x in places], np.int64)
    if not counts.sum():
        return [np.empty(0, np.int64)] * 5
    runs = np.concatenate([np.asarray(x, np.int64) for x in places if x is not None])
    start, size = np.divmod(runs, 128)
    text = np.repeat(np.repeat(np.arange(len(counts)), counts), size)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    start = np.repeat(start, size) + inner
    hashes, at = _Hashes(data), offsets[text] + start
    return [hashes.leading(at), np.zeros(len(at), np.int64), _signed(hashes.of(at, at + PASSAGE)), doc_ids[text], start * 128 + 1]


def sorted_order(keys: list[np.ndarray]) -> np.ndarray:
    """Multikey quicksort: sort by the first key, and only rows still equal by the next, and so on."""
    order = np.argsort(keys[0], kind="stable")
    tied = np.zeros(len(order), np.int64)
    for done, key in zip(keys[:-1], keys[1:], strict=True):
        differs = done[order[1:]] != done[order[:-1]]
        tied = np.concatenate([[0], np.cumsum(differs | (np.diff(tied) != 0))]) if len(order) else tied
        alike = np.flatnonzero(np.bincount(tied, minlength=1)[tied] > 1)
        if not len(alike):
            break
        order[alike] = order[alike][np.lexsort((key[order[alike]], tied[alike]))]
    return order


def _buckets(keys: list[np.ndarray], splitters: list[np.ndarray]) -> np.ndarray:
    """The number of splitters below each row; a row equal to a splitter lies before it."""
    bucket = np.searchsorted(splitters[0], keys[0], "left")
    upto = np.searchsorted(splitters[0], keys[0], "right")
    open_rows = np.flatnonzero(bucket < upto)
    while len(open_rows):
        above, equal = np.zeros(len(open_rows), bool), np.ones(len(open_rows), bool)
        for key, splitter in zip(keys, splitters, strict=True):
            own, other = key[open_rows], splitter[bucket[open_rows]]
            above |= equal & (own > other)
            equal &= own == other
        open_rows = open_rows[above]
        bucket[open_rows] += 1
        open_rows = open_rows[bucket[open_rows] < upto[open_rows]]
    return bucket.astype(np.int32)


def _suffixes(documents: DataFrame, splitters: list[np.ndarray] | None) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            keys = anchored_runs(*text_bytes(rows.column("text")), rows.column("doc_id").to_numpy(zero_copy_only=False))
            bucket = _buckets(keys, splitters) if splitters else np.zeros(len(keys[0]), np.int32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(bucket)], names=[*KEYS, "bucket"])

    return documents.select("doc_id", "text").mapInArrow(find, SUFFIXES)


def _splitters(documents: DataFrame, buckets: int) -> list[np.ndarray]:
    """Evenly spaced suffixes of a sample of documents."""
    count = documents.count()
    # Of a very large corpus, at least one in 2 ** 40.
    share = max(1, int((1 << 40) * min(1.0, 40 * buckets / max(count, 1))))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share)
    suffixes = _suffixes(drawn, None)
    thinned = suffixes.where(F.pmod(F.xxhash64("doc_id", "place"), F.lit(4)) == 0).drop("bucket").toArrow()
    keys = [thinned.column(x).to_numpy() for x in KEYS]
    order = sorted_order(keys)
    chosen = order[np.unique(np.linspace(0, len(order), buckets + 1).astype(int)[1:-1])] if len(order) > buckets else order
    return [x[chosen] for x in keys]


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> tuple[list[np.ndarray], int] | None:
    held = [x for x in batches if len(x)]
    if not held:
        return None
    table = pa.Table.from_batches(held)
    keys = [table.column(x).to_numpy() for x in KEYS]
    order = sorted_order(keys)
    return [x[order] for x in keys], table.column("bucket")[0].as_py()


def _compare(splitters: list[np.ndarray]) -> Callable:
    """Sorts a bucket; reports repeated runs, and first runs that share their anchor with other runs."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (found := _bucket_rows(batches)) is None:
            return
        keys, bucket = found
        below = [x[bucket - 1] if bucket else None for x in splitters]
        same_anchor, same = np.ones(len(keys[0]), bool), np.ones(len(keys[0]), bool)
        for i, (key, edge) in enumerate(zip(keys[:3], below, strict=False)):
            equal = np.concatenate([[edge is not None and key[0] == edge], key[1:] == key[:-1]])
            same &= equal
            same_anchor &= equal if i < 2 else True
        group = np.cumsum(~same_anchor)
        mixed = np.bincount(group, ~same) > 1
        if same_anchor[0]:
            mixed[0] = True
        if bucket < len(splitters[0]) and all(k[-1] == s[bucket] for k, s in zip(keys[:2], splitters, strict=False)):
            mixed[-1] = True
        told = same | mixed[group]
        yield pa.RecordBatch.from_arrays([pa.array(x[told]) for x in (keys[3], keys[4], same)], names=["doc_id", "place", "repeated"])

    return compare


def repeated_places(documents: DataFrame) -> DataFrame:
    """(doc_id, places): each document's runs of 100-byte passages that start earlier in the corpus too."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(documents, parts)
    dealt = _suffixes(documents, splitters).repartitionById(len(splitters[0]) + 1, F.col("bucket"))
    found = stored(dealt.mapInArrow(_compare(splitters), FOUND), "runs")

    unsure = found.where("NOT repeated").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    among, _ = split_by_ids(documents.select("doc_id", "text"), found.where("NOT repeated"))
    texts = among.join(unsure, "doc_id")
    buckets = len(splitters[0]) + 1

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            keys = single_passages(*text_bytes(rows.column("text")), ids, rows.column("places").to_pylist())
            order = sorted_order(keys)
            keys = [x[order] for x in keys]
            # What repeats within these rows is decided here, and a common passage goes on once.
            again = np.concatenate([[False], (keys[0][1:] == keys[0][:-1]) & (keys[2][1:] == keys[2][:-1])])[: len(order)]
            # Only equal passages have to meet, so a common beginning brings none together.
            bucket = (np.where(again, keys[3], keys[2]) % buckets).astype(np.int32)
            keys[1] = again.astype(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(bucket)], names=[*KEYS, "bucket"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _bucket_rows(batches)) is None:
            return
        (lead, again, digest, doc_id, place), _ = rows
        same = np.concatenate([[False], (lead[1:] == lead[:-1]) & (digest[1:] == digest[:-1])]) | (again == 1)
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[same]), pa.array(place[same])], names=["doc_id", "place"])

    single = texts.mapInArrow(passages, SUFFIXES).repartitionById(buckets, F.col("bucket"))
    single = single.mapInArrow(repeated, "doc_id long, place long")
    every = found.where("repeated").select("doc_id", "place").unionAll(single)
    return every.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _cut(text: np.ndarray, runs: list[int] | None) -> tuple[np.ndarray, int]:
    """A text without the passages of the given runs, and the number of stretches taken out."""
    if runs is None:
        return text, 0
    start, size = np.divmod(np.asarray(runs, np.int64), 128)
    ends = np.bincount(start + size - 1 + PASSAGE, minlength=len(text) + 1)
    gone = np.cumsum(np.bincount(start, minlength=len(text) + 1) - ends)[:-1] > 0
    return text[~gone], int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])


def _by_places(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with the places of their repeated runs as last column, and documents that surely have none."""
    places = stored(repeated_places(documents), "places")
    among, others = split_by_ids(documents, places)
    name = "places"
    while name in map(str.lower, documents.columns):
        name += "_"
    joined = among.select(F.struct("*").alias("document"), "doc_id").join(places, "doc_id", "left")
    return joined.select("document.*", F.col("places").alias(name)), others


def without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text without every byte of a 100-byte passage that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or further ahead in the same
    one; passages are judged on the input. Returns per document its bytes, removed
    bytes, removed stretches and the ``kept`` bytes. Null texts are empty. Further rows
    of a ``doc_id`` are documents later than all others; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            data, offsets = text_bytes(rows.column("text"))
            runs = rows.column(rows.num_columns - 1).to_pylist()
            kept = [_cut(data[a:b], x) for a, b, x in zip(offsets[:-1], offsets[1:], runs, strict=True)]
            size = np.diff(offsets)
            columns = size, size - np.array([len(x) for x, _ in kept], np.int64), np.array([n for _, n in kept], np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), *map(pa.array, columns), pa.array([x.tobytes() for x, _ in kept], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    def apply(rows: DataFrame) -> DataFrame:
        among, others = _by_places(rows)
        every = others.withColumn("places", F.lit(None).cast("array<long>")).unionAll(among)
        return every.mapInArrow(cut, SPANS)

    return with_unique_ids(documents.select("doc_id", "text"), apply)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with such passages cut from ``text``.

    A character of which a cut leaves only some bytes goes as well. Further rows of
    a ``doc_id`` are documents later than all others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            texts = [
                text if runs is None else _cut(np.frombuffer(text.encode(), np.uint8), runs)[0].tobytes().decode(errors="ignore")
                for text, runs in zip(rows.column("text").to_pylist(), rows.column(rows.num_columns - 1).to_pylist(), strict=True)
            ]
            names = rows.schema.names[:-1]
            columns = [pa.array(texts, pa.string()) if x == "text" else rows.column(x) for x in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    def apply(rows: DataFrame) -> DataFrame:
        among, others = _by_places(rows)
        return others.unionAll(among.mapInArrow(cut, rows.schema))

    return with_unique_ids(documents, apply)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
