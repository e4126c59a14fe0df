"""Scores of texts under a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes its share among the words that
followed there with its share in the corpus. The mixture weight depends on how
often the preceding word occurs. Expectation-maximisation learns the weights on
held-out counts: those of a document against the counts of all others.

Documents are dealt into chunks. A chunk asks for the corpus-wide counts of its
distinct words and word pairs, by sorted 64-bit hashes in a few packed rows, and
gets them back in the same order; so neither texts nor tables of counts travel
whole. The final weights are known only after every document was seen. Until then
a document keeps how often each pair of weight class and ratio of the two shares
occurred in it. Ratios are kept to a millionth of a power of two, which moves a
word's log10 probability by less than 0.0000002.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.keys import bucket_count, bucket_starts, planes, unplanes
from tiffin.llm.storage import stored
from tiffin.llm.words import mix, word_blocks

_ODD = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x5851F42D4C957F2D)
#: Parts of a power of two to which ratios are kept: to score texts, and to learn the few weights.
FINE, COARSE = 1 << 20, 16
#: Powers of two that ratios span. A class's last code is for pairs never seen.
SPAN = 128
CLASSES = 24
_ASKED = "bucket int, pairs boolean, chunk int, keys binary, counts binary"
_ANSWERS = "chunk int, pairs boolean, bucket int, counts binary, vocabulary long, tokens long"
_PROFILES = (
    "doc_id long, learns boolean, n_tokens long, n_known long, log_counts double, codes binary, times binary, "
    "summary boolean, vocabulary long, tokens long"
)


class _Chunk:
    """The tokens of a chunk's documents: their words, each followed by an end."""

    def __init__(self, rows: pa.Table):
        found = [x for _, x in word_blocks(rows.select(["text"]).to_batches())]
        counts = np.concatenate([np.empty(0, np.int64), *(x.counts for x in found)]) + 1
        self.text = np.repeat(np.arange(len(counts)), counts)
        ends = np.cumsum(counts)
        tokens = np.full(len(self.text), _END)
        inner = np.ones(len(tokens), bool)
        inner[ends - 1] = False
        tokens[inner] = np.concatenate([np.empty(0, np.uint64), *(x.hashes for x in found)])
        before = np.concatenate([[_END], tokens[:-1]])
        before[ends - counts] = _END
        self.counts = counts
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.before = np.searchsorted(self.words, before)
        # 48 bits tell pairs apart within a bucket.
        pairs = mix(before * _ODD + tokens) & np.uint64(0xFFFFFFFFFFFF0000)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)


def profiles(documents: DataFrame, learns: Column) -> DataFrame:
    """What each document's score needs besides corpus totals and weights, and summaries that hold these.

    Counts come from documents where ``learns``. Each of these is also held against
    the counts of all others, to learn the weights from.
    """
    buckets = bucket_count(documents)
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(2 * buckets)).cast("int")
    dealt = documents.select(chunk.alias("chunk"), "doc_id", "text", learns.alias("learns"))

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        chunk, out = _Chunk(rows), []
        own = rows.column("learns").to_numpy().astype(np.float64)[chunk.text]
        for pairs, keys, ids in ((False, chunk.words, chunk.word), (True, chunk.pairs, chunk.pair)):
            counts = np.bincount(ids, own, len(keys)).astype(np.uint32)
            starts = bucket_starts(keys, buckets)
            for bucket in np.flatnonzero(np.diff(starts)):
                part = slice(starts[bucket], starts[bucket + 1])
                out.append((int(bucket), pairs, key[0].as_py(), planes(keys[part]), planes(counts[part])))
        types = [pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["bucket", "pairs", "chunk", "keys", "counts"])

    def answer(rows: pa.Table) -> pa.Table:
        keys = [unplanes(x, np.uint64) for x in rows.column("keys").to_pylist()]
        counts = np.concatenate([unplanes(x, np.uint32) for x in rows.column("counts").to_pylist()])
        known, ids = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(ids, counts, len(known)).astype(np.int64)
        parts = np.split(totals[ids], np.cumsum([len(x) for x in keys])[:-1])
        # One row of each bucket carries the bucket's part of the corpus totals.
        sizes = np.zeros((2, len(keys)), np.int64)
        if not rows.column("pairs")[0].as_py():
            sizes[:, 0] = np.count_nonzero(totals), totals.sum()
        answers = pa.array([planes(x) for x in parts], pa.binary())
        columns = [rows.column("chunk"), rows.column("pairs"), rows.column("bucket"), answers, *map(pa.array, sizes)]
        return pa.table(columns, ["chunk", "pairs", "bucket", "counts", "vocabulary", "tokens"])

    def profile(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, answers = _Chunk(rows), answers.sort_by("bucket")
        word, pair = (
            np.concatenate([unplanes(x, np.int64) for x in answers.filter(pa.compute.equal(answers["pairs"], kind))["counts"].to_pylist()])
            for kind in (False, True)
        )
        of_word, of_before, of_pair = word[chunk.word], word[chunk.before], pair[chunk.pair]
        texts = len(chunk.counts)
        codes, times, ends = _by_text(chunk.text, _codes(of_word, of_before, of_pair, FINE), texts)
        learned = rows.column("learns").to_numpy()[chunk.text]
        others = [
            total[learned] - _own_counts(chunk.text[learned], ids[learned])
            for total, ids in ((of_word, chunk.word), (of_before, chunk.before), (of_pair, chunk.pair))
        ]
        # The word before counts as often as it occurs, as in the corpus.
        held, held_times = np.unique(_codes(*(np.maximum(x, 0) for x in others), COARSE), return_counts=True)
        pack = lambda values: [planes(x) for x in np.split(values.astype(np.uint32), ends)]
        one = lambda values, last: pa.array([*values, last])
        return pa.table(
            {
                "doc_id": one(rows.column("doc_id").to_pylist(), None).cast(pa.int64()),
                "learns": one(rows.column("learns").to_pylist(), None),
                "n_tokens": one(chunk.counts.tolist(), 0),
                "n_known": one(np.bincount(chunk.text, of_word > 0, texts).astype(np.int64).tolist(), 0),
                "log_counts": one(np.bincount(chunk.text, np.log10(of_word + 1.0), texts).tolist(), 0.0),
                "codes": one(pack(codes), planes(held.astype(np.uint32))),
                "times": one(pack(times), planes(held_times.astype(np.uint32))),
                "summary": one([False] * texts, True),
                "vocabulary": one([0] * texts, pa.compute.sum(answers["vocabulary"]).as_py()),
                "tokens": one([0] * texts, pa.compute.sum(answers["tokens"]).as_py()),
            }
        )

    answers = dealt.groupBy("chunk").applyInArrow(ask, _ASKED).groupBy("bucket", "pairs").applyInArrow(answer, _ANSWERS)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(profile, _PROFILES)


def _codes(word: np.ndarray, before: np.ndarray, pair: np.ndarray, steps: int) -> np.ndarray:
    """Class of the weight and ratio of the two shares, but for the corpus size, as one number."""
    last = SPAN * steps - 1
    kind = np.minimum(np.ceil(np.log2(before + 1.0)), CLASSES - 1).astype(np.int64)
    seen = (pair > 0) & (before > 0)
    ratio = np.where(seen, pair, 1) / np.maximum(before, 1) / (word + 1.0)
    place = np.minimum(np.rint(-np.log2(np.minimum(ratio, 1.0)) * steps), last - 1).astype(np.int64)
    return kind * (last + 1) + np.where(seen, place, last)


def _by_text(text: np.ndarray, codes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct codes with their counts, and where all but the last text's end."""
    keys, times = np.unique((text << 32) + codes, return_counts=True)
    text, codes = keys >> 32, keys & 0xFFFFFFFF
    return codes, times, np.searchsorted(text, np.arange(1, texts))


def _own_counts(text: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How often each token's text holds the same id."""
    _, where, counts = np.unique((text << 32) + ids, return_inverse=True, return_counts=True)
    return counts[where]


def mixture_weights(codes: np.ndarray, times: np.ndarray, size: int, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation of each class's weight for the share after the preceding word."""
    kind, ratio = _decoded(codes, size, COARSE)
    weights, total = np.full(CLASSES, 0.5), np.bincount(kind, times, CLASSES)
    for _ in range(rounds):
        from_pair = weights[kind] * ratio
        part = from_pair / (from_pair + 1 - weights[kind])
        weights = (np.bincount(kind, times * part, CLASSES) + 0.5) / (total + 1)
    weights[0] = 0  # nothing is known to follow a word that never occurred
    return weights


def _decoded(codes: np.ndarray, size: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes, and how many times likelier a word is after the preceding one than anywhere."""
    kind, place = np.divmod(codes, SPAN * steps)
    return kind, np.where(place == SPAN * steps - 1, 0.0, np.exp2(-place / steps) * size)


def interpolated_scores(documents: DataFrame, learns: Column) -> DataFrame:
    """log10 probabilities of whole texts under the model, and under word counts with one added to each.

    Words are cut at ASCII white space, with A-Z lower-cased; the end of a text
    counts as a token, so empty and null texts have one. ``doc_id`` is unique;
    other columns are ignored.
    """
    known = stored(profiles(documents, learns), "profiles")
    summaries = known.where("summary")
    totals = summaries.agg(F.sum("vocabulary"), F.sum("tokens")).first()
    vocabulary, tokens = (x or 0 for x in totals)
    size = tokens + vocabulary + 1

    def spread(batches):
        for batch in batches:
            for codes, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                both = [pa.array(unplanes(x, np.uint32).astype(np.int64)) for x in (codes, times)]
                yield pa.RecordBatch.from_arrays(both, names=["code", "times"])

    held = summaries.select("codes", "times").mapInArrow(spread, "code long, times long")
    held = held.groupBy("code").agg(F.sum("times").alias("times")).toArrow()
    codes, times = (held.column(x).to_numpy().astype(np.int64) for x in ("code", "times"))
    weights = mixture_weights(codes, times, size)

    def gain(codes: bytes, times: bytes) -> float:
        kind, ratio = _decoded(unplanes(codes, np.uint32).astype(np.int64), size, FINE)
        weight = weights[kind]
        return float(np.log10(np.maximum(1 - weight + weight * ratio, 1e-300)) @ unplanes(times, np.uint32))

    def score(batches):
        for batch in batches:
            gained = list(map(gain, batch.column("codes").to_pylist(), batch.column("times").to_pylist()))
            base = batch.column("log_counts").to_numpy() - batch.column("n_tokens").to_numpy() * np.log10(size)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("doc_id", "learns", "n_tokens", "n_known")), pa.array(base), pa.array(base + gained)],
                names=["doc_id", "learns", "n_tokens", "n_known", "base_score", "score"],
            )

    schema = "doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double"
    return known.where("NOT summary").mapInArrow(score, schema).withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents; a seventh is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = interpolated_scores(spark.read.parquet(f"{folder}/documents.parquet"), fold != 2)
    return scored.select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
