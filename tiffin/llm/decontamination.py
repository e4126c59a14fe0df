"""Removal of benchmark passages from documents with a suffix automaton.

The automaton of all item texts is fed a document's words one by one and keeps
the length of the longest item passage that ends there. A passage counts from
``window`` words on; an item of fewer words counts when it occurs whole. Only
stretches of words that all occur in the benchmark are fed: any other word sets
the length back to zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.lookup import split_by_ids
from tiffin.llm.storage import stored
from tiffin.llm.words import ALPHANUMERIC, text_bytes, word_blocks, words

WINDOW = 10
#: Item text that one automaton may hold, in some 300 MB; a larger benchmark takes a pass over the documents for each part.
PART_BYTES = 2 << 20
MATCHES = "doc_id long, n_words long, spans array<struct<start:long,end:long,first:long,last:long>>, items array<string>"


class SuffixAutomaton:
    """All passages of a set of word sequences, with the sequences in which each occurs."""

    def __init__(self, sequences: Iterable[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        short = []
        for mark, (item, sequence) in enumerate(sequences, 1):
            if sequence:
                state = self._append(self.last_state if mark > 1 and len(self.next) > 1 else 0, -mark)
                for word in sequence:
                    state = self._append(state, word)
                    self.items[state].add(item)
                self.last_state = state
                if len(sequence) < window:
                    short.append((item, sequence))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, sequence in short:
            state = 0
            for word in sequence:
                state = self.next[state][word]
            self.whole.setdefault(state, []).append((len(sequence), item))
        self.shortest = min([window, *(len(x) for _, x in short)])

    def _append(self, last: int, word: int) -> int:
        """Extend the text read so far, which ends in state ``last``, by a word."""
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] > self.length[at] + 1:
                twin = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
                self.link[target] = twin
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = twin
                    at = self.link[at]
                target = twin
            self.link[new] = target
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Passages found in a sequence: first word, the word after the last, and their items."""
        state = length = 0
        for i, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length < self.shortest:
                continue
            at = state
            while at > 0 and self.length[self.link[at]] >= self.window:
                at = self.link[at]
            if length >= self.window:
                yield i - self.window, i, self.items[at]
            while at > 0:
                for size, item in self.whole.get(at, ()):
                    if size <= length:
                        yield i - size, i, {item}
                at = self.link[at]


def _automaton(items: list[tuple[str, str]], window: int) -> tuple[np.ndarray, SuffixAutomaton]:
    found = words(*text_bytes([x.encode() for _, x in items]), ALPHANUMERIC)
    vocabulary, ids = np.unique(found.hashes, return_inverse=True)
    parts = np.split(ids, found.first[1:-1]) if items else []
    return vocabulary, SuffixAutomaton(((k, x.tolist()) for (k, _), x in zip(items, parts, strict=True)), window)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the spans of benchmark passages and the ids of their items.

    ``spans`` are apart from each other, in order, as word positions ``start`` to
    ``end`` and byte positions ``first`` to ``last``. Words are runs of letters,
    digits and non-ASCII characters with A-Z lower-cased. Null texts and ids of
    items are passed over, and so are texts without words. Each row of
    ``documents`` needs its own ``doc_id``; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    passes = []
    for part in range(parts):
        held = [tuple(x) for x in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        passes.append(_pass(documents.select("doc_id", "text"), held, window))
    if parts == 1:
        return passes[0]
    found = passes[0]
    for more in passes[1:]:
        found = found.unionAll(more)
    together = F.sort_array(F.flatten(F.collect_list("spans")))
    items_found = F.array_distinct(F.flatten(F.collect_list("items")))
    merged = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), together.alias("s"), items_found.alias("items"))
    return merged.select("doc_id", "n_words", F.expr(_JOINED).alias("spans"), "items")


#: Joins sorted spans that touch or overlap.
_JOINED = """
aggregate(s, cast(array() AS array<struct<start:bigint,end:bigint,first:bigint,last:bigint>>), (done, x) ->
  CASE WHEN size(done) > 0 AND x.start <= element_at(done, -1).end THEN concat(slice(done, 1, size(done) - 1), array(
    named_struct('start', element_at(done, -1).start, 'end', greatest(x.end, element_at(done, -1).end),
      'first', element_at(done, -1).first, 'last', greatest(x.last, element_at(done, -1).last))))
  ELSE concat(done, array(x)) END)
"""


def _pass(documents: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    vocabulary, automaton = _automaton(items, window)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches, ALPHANUMERIC):
            spans: list[list[dict]] = [[] for _ in range(len(rows))]
            names: list[set[str]] = [set() for _ in range(len(rows))]
            for text, start, ids in _known_runs(found, vocabulary, automaton.shortest):
                hit = np.zeros(len(ids), bool)
                for first, last, item in automaton.matches(ids.tolist()):
                    hit[first:last] = True
                    names[text] |= item
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))) + start
                for a, b in edges.reshape(-1, 2).tolist():
                    own = {"start": a - int(found.first[text]), "end": b - int(found.first[text])}
                    own |= {"first": int(found.starts[a] - found.offsets[text]), "last": int(found.ends[b - 1] - found.offsets[text])}
                    spans[text].append(own)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(found.counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "end", "first", "last")]))),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "spans", "items"],
            )

    return documents.mapInArrow(match, MATCHES)


def _known_runs(found, vocabulary: np.ndarray, least: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Stretches of at least ``least`` vocabulary words: their text, first word and word numbers."""
    if not len(vocabulary) or not len(found.hashes):
        return
    ids = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
    known = vocabulary[ids] == found.hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    heads = found.first[:-1][found.counts > 0]
    begins[heads] = known[heads]
    starts = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(~known), len(known))
    ends = np.minimum(stops[np.searchsorted(stops, starts)], np.append(starts[1:], len(known)))
    texts = np.searchsorted(found.first, starts, "right") - 1
    for text, a, b in zip(texts.tolist(), starts.tolist(), ends.tolist(), strict=True):
        if b - a >= least:
            yield text, a, ids[a:b]


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of documents, and drop those of which they cover over the share ``most``.

    A line break takes the place of each passage. All columns are kept.
    """
    found = benchmark_matches(documents, benchmark, window).where(F.size("spans") > 0)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start) / F.col("n_words")
    found = stored(found.select("doc_id", "spans", covered.alias("covered")), "benchmark-spans")
    among, others = split_by_ids(documents, found)
    joined = among.select(F.struct("*").alias("document"), "doc_id", "text").join(found, "doc_id", "left")
    kept = joined.where(F.coalesce("covered", F.lit(0.0)) <= most)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.expr(_CUT))
    return others.unionAll(kept.select(F.col("document").withField("text", text).alias("document")).select("document.*"))


#: The text before, between and after the spans; byte positions, so the cuts are made on UTF-8.
_CUT = """
decode(aggregate(spans, named_struct('text', cast('' AS binary), 'at', 0L), (done, x) -> named_struct(
  'text', concat(done.text, substring(cast(text AS binary), cast(done.at + 1 AS int), cast(x.first - done.at AS int)),
    cast('\\n' AS binary)), 'at', x.last),
  done -> concat(done.text, substring(cast(text AS binary), cast(done.at + 1 AS int)))), 'UTF-8')
"""


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "benchmark"))
    found = benchmark_matches(documents, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
