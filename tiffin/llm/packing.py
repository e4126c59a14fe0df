"""Packing of documents into training sequences by fitted patterns of lengths.

Only the histogram of lengths reaches the driver, so the plan is as small for a
billion documents as for a thousand. Patterns of a few documents that fill a
sequence are enumerated over classes of lengths; non-negative least squares finds
how often to repeat each so that together they match the histogram. The counts
are rounded down, and everything left over goes where it fits most tightly. The
plan says where the n-th piece of each length lies; Spark numbers the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.storage import stored
from tiffin.llm.tokens import encoded, tokenizer_json

CAPACITY = 4096
CLASSES = 48
MOST_IN_PATTERN = 4
#: Pieces of equal length are numbered in so many groups, so that a common length is no single task.
GROUPS = 64
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
PLACES = "row long, sequence_id long, offset long"
PACKED = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
CHECKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def patterns(classes: int = CLASSES, most: int = MOST_IN_PATTERN) -> np.ndarray:
    """Every way to fill ``classes`` units with 2 to ``most`` lengths; a column counts the lengths of 1, 2, ... units."""
    found: list[tuple[int, ...]] = []

    def extend(chosen: tuple[int, ...], left: int) -> None:
        if left == 0 and len(chosen) > 1:
            found.append(chosen)
        elif left and len(chosen) < most:
            for unit in range(min(left, chosen[-1] if chosen else classes), 0, -1):
                extend((*chosen, unit), left - unit)

    extend((), classes)
    out = np.zeros((classes, len(found)))
    for column, chosen in enumerate(found):
        np.add.at(out[:, column], np.array(chosen) - 1, 1)
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by an active set that grows and shrinks."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while active.any():
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (trial[active] > 0).all():
                x = trial
                break
            sinking = active & (trial <= 0)
            step = np.min(x[sinking] / np.maximum(x[sinking] - trial[sinking], 1e-300))
            x = x + min(step, 1.0) * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class Plan:
    """Places pieces, known only by length and count, in sequences.

    ``runs[length]`` lists (count, first sequence, offset): the next ``count``
    pieces of that length go to consecutive sequences at the same offset.
    """

    def __init__(self, counts: np.ndarray, capacity: int = CAPACITY, classes: int = CLASSES):
        self.capacity, self.left = capacity, counts.astype(np.int64)
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.sequences = 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []
        self._patterns(classes)
        self._rest()

    def _patterns(self, classes: int) -> None:
        """Start sequences by the fitted patterns, each but for its shortest piece, which is chosen to fit later."""
        lengths = np.arange(len(self.left))
        unit = self.capacity / classes
        of = np.clip(np.ceil(lengths / unit).astype(int), 1, classes) - 1
        histogram = np.bincount(of, self.left, classes)
        if not histogram.any():
            return
        shapes = patterns(classes)
        repeats = np.floor(nonnegative_least_squares(shapes, histogram)).astype(np.int64)
        for column in np.flatnonzero(repeats):
            chosen = np.repeat(np.arange(classes), shapes[:, column].astype(int))[::-1]
            need = np.bincount(chosen, minlength=classes)
            there = np.bincount(of, self.left, classes).astype(np.int64)
            count = int(min(repeats[column], *(there[c] // need[c] for c in np.flatnonzero(need))))
            if count:
                self._start(chosen[:-1], count, of)

    def _start(self, chosen: np.ndarray, count: int, of: np.ndarray) -> None:
        groups = [(self.sequences, count, 0)]
        self.sequences += count
        for kind in chosen:
            pieces = [(n, int(self.left[n])) for n in np.flatnonzero((of == kind) & (self.left > 0))[::-1]]
            after = []
            for first, size, offset in groups:
                while size:
                    length, there = pieces[0]
                    taken = min(size, there)
                    self._put(int(length), taken, first, offset)
                    after.append((first, taken, offset + int(length)))
                    first, size = first + taken, size - taken
                    pieces[0] = (length, there - taken)
                    if taken == there:
                        pieces.pop(0)
            groups = after
        for first, size, offset in groups:
            self._open(self.capacity - offset, first, size)

    def _rest(self) -> None:
        """Longest first, put each piece into the smallest gap that holds it, or else into a new sequence."""
        for length in range(len(self.left) - 1, 0, -1):
            while count := int(self.left[length]):
                at = bisect_left(self.sizes, length)
                if at < len(self.sizes):
                    gap = self.sizes[at]
                    first, size = self.gaps[gap].pop()
                    taken = min(size, count)
                    if size > taken:
                        self.gaps[gap].append((first + taken, size - taken))
                    elif not self.gaps[gap]:
                        self.sizes.pop(at)
                    self._put(length, taken, first, self.capacity - gap)
                    self._open(gap - length, first, taken)
                else:
                    new = max(1, count // (self.capacity // length))
                    self._open(self.capacity, self.sequences, new)
                    self.sequences += new

    def _put(self, length: int, count: int, first: int, offset: int) -> None:
        self.runs[length].append((count, first, offset))
        self.left[length] -= count

    def _open(self, gap: int, first: int, size: int) -> None:
        if gap:
            if not self.gaps[gap]:
                insort(self.sizes, gap)
            self.gaps[gap].append((first, size))

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs by ascending key (length * 2 ** 40 + number of the first piece), with sequences and offsets."""
        keys, first, offsets = [], [], []
        for length in sorted(self.runs):
            number = length << 40
            for count, sequence, offset in self.runs[length]:
                keys.append(number)
                first.append(sequence)
                offsets.append(offset)
                number += count
        return np.array(keys, np.int64), np.array(first, np.int64), np.array(offsets, np.int64)


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of (doc_id, text) rows: longer documents are cut at multiples of ``capacity``, a null text is empty."""
    definition = tokenizer_json(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, counts in encoded(batches, definition):
            pieces = -(-counts // capacity)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(capacity, np.repeat(counts, pieces) - start)
            # The pieces follow each other without gaps, as the ids do.
            ends = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(doc_ids, pieces), pa.int64()),
                    pa.array(number, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length)),
                    pa.ListArray.from_arrays(ends, pa.array(ids.view(np.int32))),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Give every token piece of (doc_id, text) rows a sequence of at most ``capacity`` tokens and a place in it.

    A row holds the piece's token ``ids``; those of a sequence's rows, by ascending
    ``offset``, are the sequence. Sequences have no gaps. An empty table gives no
    rows; other columns are ignored.
    """
    pieces = token_pieces(documents, capacity, tokenizer).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    # Pieces are numbered without their ids, which are many times larger.
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).alias("group")
    lengths = pieces.select("row", "doc_id", "piece", "length", group)
    counts = np.zeros((capacity + 1, GROUPS), np.int64)
    for length, number, count in lengths.groupBy("length", "group").count().collect():
        counts[length, number] = count
    before = np.cumsum(counts, axis=1) - counts
    keys, first, offsets = Plan(counts.sum(axis=1), capacity).table()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number, nth = (batch.column(x).to_numpy() for x in ("length", "group", "nth"))
            key = (length << 40) + before[length, number] + nth - 1
            run = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(first[run] + key - keys[run]), pa.array(offsets[run])],
                names=["row", "sequence_id", "offset"],
            )

    nth = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "row"))
    places = lengths.withColumn("nth", nth.cast("long")).mapInArrow(place, PLACES)
    return pieces.join(places.hint("shuffle_hash"), "row").select(*PACKED)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids, as little-endian 32-bit integers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    return packed.mapInArrow(check, CHECKED)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table into sequences of 4096 tokens, and sum up each piece's ids."""
    return with_checksums(pack(spark.read.parquet(f"{folder}/documents.parquet")))
