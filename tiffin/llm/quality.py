"""Text quality by a factorisation machine.

A document is a sparse vector: hashed words, and one feature per statistic of its
structure (such as the share of capitals, or of repeated words) for the range in
which the statistic lies. The machine adds a weight per feature and a product of
low-rank factors per pair of features. The sum over pairs is half of the squared
sum less the sum of squares, so a score takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.words import FOLDED, Words, word_blocks

WORD_FEATURES = 1 << 16
RANGES = 16
STATISTICS = 7
FACTORS = 8
#: Labelled documents that the machine learns from, at most; more hardly change it.
SAMPLE = 20_000
THRESHOLD = 0.3
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = np.isin(FOLDED, np.arange(97, 123)) | (np.arange(256) >= 128)
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LINE = np.arange(256) == 10
_SYMBOL = ~(_LETTER | _DIGIT | np.isin(np.arange(256), [32, *range(9, 14)]))


@dataclass
class Features:
    """Sparse rows: feature numbers, their values, and where each row begins."""

    ids: np.ndarray
    values: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _statistics(found: Words, repeated: np.ndarray) -> np.ndarray:
    """Structure of each text as values from 0 to 1, one column per statistic."""
    sums = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[found.data], dtype=np.int64)])[found.offsets])
    size, count = np.maximum(np.diff(found.offsets), 1), np.maximum(found.counts, 1)
    letters = np.maximum(sums(_LETTER), 1)
    columns = [
        sums(_UPPER) / letters,
        sums(_SYMBOL) / size,
        sums(_DIGIT) / size,
        np.minimum(sums(_LINE) / count * 4, 1),
        repeated / count,
        np.minimum(size / count / 32, 1),
        np.log1p(size) / 16,
    ]
    return np.clip(np.stack(columns, axis=1), 0, 1)


def metadata_ranges(rows: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """The range in which each numeric column's value lies, by its logarithm; the last is for unknown values."""
    out = np.full((len(rows), len(columns)), RANGES - 1)
    for i, column in enumerate(columns):
        values = rows.column(column).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
        known = np.isfinite(values)
        out[known, i] = np.minimum(np.log1p(np.maximum(values[known], 0)), RANGES - 2)
    return out


def features(found: Words, metadata: np.ndarray | None = None) -> Features:
    """Hashed words, weighted by their logarithmic counts to a norm of 1, and ranges of statistics and ``metadata``."""
    texts = len(found.first) - 1
    slot = (found.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    keys, counts = np.unique(found.texts * WORD_FEATURES + slot, return_counts=True)
    text, slot = np.divmod(keys, WORD_FEATURES)
    distinct = np.bincount(text, minlength=texts)
    stats = _statistics(found, found.counts - distinct)
    weight = 1 + np.log(counts)
    norm = np.sqrt(np.bincount(text, weight**2, texts))
    ranges = np.minimum(np.sqrt(stats) * RANGES, RANGES - 1).astype(np.int64)
    ranges = ranges if metadata is None else np.hstack([ranges, metadata])
    kinds = ranges.shape[1]
    ranges = WORD_FEATURES + np.arange(kinds) * RANGES + ranges
    rows = np.concatenate([text, np.repeat(np.arange(texts), kinds)])
    order = np.argsort(rows, kind="stable")
    ids = np.concatenate([slot, ranges.reshape(-1)])[order]
    values = np.concatenate([weight / norm[text], np.full(texts * kinds, 0.5)])[order]
    first = np.concatenate([[0], np.cumsum(distinct + kinds)])
    return Features(ids, values.astype(np.float32), first)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(float), -30, 30)))


class FactorisationMachine:
    """Probability of label 1 from linear weights and pairwise factors.

    ``metadata`` names numeric columns of the documents that count as features too.
    """

    def __init__(self, metadata: tuple[str, ...] = (), factors: int = FACTORS, seed: int = 0):
        self.metadata = metadata
        size = WORD_FEATURES + RANGES * (STATISTICS + len(metadata))
        # Column 0 is the linear weight, the others are the factors.
        self.weights = np.random.default_rng(seed).normal(0, 0.05, (size, factors + 1)).astype(np.float32)
        self.weights[:, 0] = 0
        self.bias = 0.0

    def judge(self, rows: pa.RecordBatch, found: Words) -> np.ndarray:
        """Scores of documents and their words."""
        return self.scores(features(found, metadata_ranges(rows, self.metadata)))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights[x.ids] * x.values[:, None]
        sums = np.add.reduceat(terms, x.first[:-1], axis=0)
        squares = np.add.reduceat(np.square(terms[:, 1:]).sum(axis=1), x.first[:-1])
        return terms, sums, self.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - squares)

    def scores(self, x: Features) -> np.ndarray:
        """Scores of all rows; every row has features."""
        return _logistic(self._sums(x)[2])

    def fit(self, x: Features, labels: np.ndarray, steps: int = 700, rate: float = 0.1, batch: int = 128) -> None:
        """Minimise the logistic loss by steps on small batches, scaled to each weight's past gradients."""
        rng, past = np.random.default_rng(0), np.full_like(self.weights, 1e-3)
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        for _ in range(steps):
            drawn = rng.integers(0, len(labels), batch)
            part = take(x, drawn)
            terms, sums, margin = self._sums(part)
            error = (_logistic(margin) - labels[drawn]).astype(np.float32)[part.rows]
            gradient = np.empty_like(terms)
            gradient[:, 0] = 1
            gradient[:, 1:] = sums[part.rows, 1:] - terms[:, 1:]
            gradient *= (error * part.values)[:, None]
            order = np.argsort(part.ids, kind="stable")
            ids, first = np.unique(part.ids[order], return_index=True)
            total = np.add.reduceat(gradient[order], first, axis=0) / batch + 1e-6 * self.weights[ids]
            past[ids] += np.square(total)
            self.weights[ids] -= rate * total / np.sqrt(past[ids])


def take(x: Features, rows: np.ndarray) -> Features:
    """The given rows, in that order."""
    counts = np.diff(x.first)[rows]
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(x.first[:-1][rows] - first[:-1], counts)
    return Features(x.ids[at], x.values[at], first)


def train(labelled: DataFrame, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Learn from (text, quality, metadata) rows with labels 0 and 1; without any row, every score is near 0.5.

    Their features meet on one machine, so their number has to be bounded.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches):
            x = features(found, metadata_ranges(rows, metadata))
            parts = [np.split(v, x.first[1:-1]) for v in (x.ids.astype(np.int32), x.values)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("quality"), *(pa.array([p.tobytes() for p in v], pa.binary()) for v in parts)],
                names=["quality", "ids", "values"],
            )

    rows = labelled.select("text", *metadata, F.col("quality").cast("int").alias("quality")).mapInArrow(prepare, "quality int, ids binary, values binary").toArrow()
    machine = FactorisationMachine(metadata)
    if len(rows):
        ids = [np.frombuffer(x, np.int32) for x in rows["ids"].to_pylist()]
        values = np.concatenate([np.frombuffer(x, np.float32) for x in rows["values"].to_pylist()])
        first = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        machine.fit(Features(np.concatenate(ids), values, first), rows["quality"].to_numpy().astype(float))
    return machine


def score(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Scores of (doc_id, text) rows from 0 to 1, higher for better text; null texts count as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(machine.judge(rows, found))], names=["doc_id", "score"]
            )

    return documents.select("doc_id", "text", *machine.metadata).mapInArrow(apply, "doc_id long, score double")


def keep_good(documents: DataFrame, machine: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns kept, whose text scores at least ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches):
            yield rows.filter(pa.array(machine.judge(rows, found) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trained_on(
    documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, metadata: tuple[str, ...] = ()
) -> FactorisationMachine:
    """A machine trained on labelled documents that aren't held out, or on about ``sample`` of them.

    The sample is drawn from the labels by a hash of their ids. It is small enough
    to be broadcast, so no text is shuffled. Labels other than 0 and 1 are passed over.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < max(1, int(share * (1 << 40))))
    return train(documents.select("doc_id", "text", *metadata).join(F.broadcast(drawn), "doc_id"), metadata)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and the resulting decision."""
    documents, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    scored = score(documents, trained_on(documents, labels, metadata=("n_chars",)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
