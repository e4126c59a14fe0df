"""Detection and collapsing of periodic runs: the same words over and over, as left by broken generators and templates.

Whether two places of a text continue alike, and for how long, is asked of a
structure that sorts only the suffixes at positions of a difference cover. Any two
places meet such positions after the same few words. Those words are compared
directly; from there on, the answer is the least common prefix among neighbours
in the sorted order, read off a sparse table.

A run of period p that is at least e * p words long contains a multiple of
(e - 1) * p at which the text equals itself p words on. So it is enough to ask at
these multiples, for every p: a harmonic number of questions per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.words import Words, mix, word_blocks

#: Every difference modulo 13 is a difference of two of these.
COVER, MODULUS = np.array([0, 1, 3, 9]), 13
#: A run repeats its period so often at least, and is so many words long.
REPEATS, SHORTEST = 4, 6
#: Questions that are asked at a time.
ASKED = 1 << 20
_RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _synchronised() -> np.ndarray:
    """For each pair of residues, the least number of words after which both are in the cover."""
    covered = np.isin(np.arange(MODULUS), COVER)
    both = [covered[(np.arange(MODULUS)[:, None] + i) % MODULUS] & covered[(np.arange(MODULUS)[None, :] + i) % MODULUS] for i in range(MODULUS)]
    return np.argmax(both, axis=0)


SYNCHRONISED = _synchronised()


class Extensions:
    """Answers for how many words two places of a text continue alike.

    ``text`` holds a number per word; answers stop at its end.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        # The values behind the end differ from each other and, but for chance, from all words.
        self.text = np.concatenate([text, mix(np.arange(1, MODULUS + 1, dtype=np.uint64) + text.sum(dtype=np.uint64))])
        at = np.concatenate([np.arange(start, n + 1, MODULUS) for start in COVER])
        slot = np.zeros(n + 1, np.int64)
        slot[at] = np.arange(len(at))
        names = np.zeros(len(at), np.uint64)
        for i in range(MODULUS):
            names = mix(names + self.text[np.minimum(at + i, len(self.text) - 1)])
        # Names of ever longer stretches: 1, 2, 4... blocks of words from each position.
        levels = [np.unique(names, return_inverse=True)[1]]
        while levels[-1].max(initial=0) + 1 < len(at):
            name, step = levels[-1], 1 << (len(levels) - 1)
            follows = name[np.minimum(np.arange(len(at)) + step, len(at) - 1)]
            levels.append(np.unique(name * len(at) + follows, return_inverse=True)[1])
        order = np.argsort(levels[-1])
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for number, name in reversed(list(enumerate(levels))):
            same = name[np.minimum(a, len(at) - 1)] == name[np.minimum(b, len(at) - 1)]
            for x in (common, a, b):
                x[same] += 1 << number
        self.rank = levels[-1][slot]
        self.least = [common.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(common):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, ``most`` at the most, one by one."""
        alike = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            going = going[self.text[a[going] + alike[going]] == self.text[b[going] + alike[going]]]
            alike[going] += 1
            going = going[alike[going] < most[going]]
        return alike

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, which are different places each time."""
        until = SYNCHRONISED[a % MODULUS, b % MODULUS]
        alike = self._compared(a, b, until)
        on = np.flatnonzero(alike == until)
        low, high = np.sort([self.rank[a[on] + until[on]], self.rank[b[on] + until[on]]], axis=0)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for number in np.unique(level):
            rows = np.flatnonzero(level == number)
            least = self.least[number]
            blocks[rows] = np.minimum(least[low[rows]], least[high[rows] - (1 << number)])
        alike[on] += blocks * MODULUS
        alike[on] += self._compared(a[on] + alike[on], b[on] + alike[on], np.full(len(on), MODULUS))
        return alike


def _grid(n: int, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to ask at, and their periods, up to a period of ``longest``."""
    periods = np.arange(1, longest + 1)
    counts = -(-n // (periods * (repeats - 1)))
    ends = np.cumsum(counts)
    first = 0
    while first < longest:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + ASKED, "right")))
        number = np.arange(counts[first:last].sum()) - np.repeat(ends[first:last] - counts[first:last] - (ends[first] - counts[first]), counts[first:last])
        period = np.repeat(periods[first:last], counts[first:last])
        yield number * period * (repeats - 1), period
        first = last


def find_runs(text: np.ndarray, longest: int, repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, end, period) of all runs in a row of numbers, by start, then period.

    ``longest`` is the longest possible period.
    """
    asked = [np.zeros((2, 0), np.int64)]
    for at, period in _grid(len(text), longest, repeats):
        inside = at + period < len(text)
        at, period = at[inside], period[inside]
        alike = text[at] == text[at + period]
        asked.append(np.array([at[alike], period[alike]]))
    at, period = np.hstack(asked)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    onwards, backwards = Extensions(text), Extensions(text[::-1])
    last = len(text) - 1
    end = at + period + onwards(at, at + period)
    start = at + 1 - backwards(last - at, last - at - period)
    long = end - start >= np.maximum(repeats * period, shortest)
    start, end, period = start[long], end[long], period[long]
    # The same stretch also has the multiples of its period.
    order = np.lexsort([period, end, start])
    found = np.array([start, end, period]).T[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[new]
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def _collapsed(found: Words, dropped: np.ndarray) -> pa.Array:
    """Each text's words that are not ``dropped``, joined by one space."""
    kept = np.flatnonzero(~dropped)
    texts = found.texts[kept]
    # One more byte, made a space, follows every word but its text's last.
    spaced = np.zeros(len(kept), bool)
    spaced[:-1] = texts[1:] == texts[:-1]
    edges = np.zeros(len(found.data) + 2, np.int32)
    np.add.at(edges, found.starts[kept], 1)
    np.add.at(edges, found.ends[kept] + spaced, -1)
    held = np.cumsum(edges[: len(found.data)]) > 0
    data = found.data.copy()
    data[found.ends[kept][spaced]] = 32
    offsets = np.concatenate([[0], np.cumsum(held)])[found.offsets]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[held])]
    return pa.Array.from_buffers(pa.large_utf8(), len(offsets) - 1, buffers).cast(pa.string())


def collapse_runs(documents: DataFrame, repeats: int = REPEATS, shortest: int = SHORTEST) -> DataFrame:
    """Per document: the periodic runs of its words, and the text with each cut to one period.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch whose
    words equal those ``period`` further on, its smallest such number, that no
    neighbouring word extends. It is at least ``repeats`` periods and ``shortest``
    words long. ``collapsed`` leaves out a word if any run holds it after the run's
    first period, and joins the others by single spaces.

    A text without words, a null one too, has no runs and collapses to an empty one.
    Texts are processed whole, a very long one by itself, in memory of some hundred
    bytes per word. Every row is judged by itself, also if ids repeat; columns other
    than ``doc_id`` and ``text`` are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches, folded=False):
            # Equal words of different texts get different numbers, so that no run crosses texts.
            text = mix(found.hashes + mix(found.texts.astype(np.uint64) + np.uint64(1)))
            runs = find_runs(text, int(found.counts.max(initial=0)) // repeats, repeats, shortest)
            start, end, period = runs.T
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            own = np.searchsorted(found.first, start, "right") - 1
            held = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - found.first[own], end - start, period)], names=["start", "length", "period"]
            )
            per_text = pa.array(np.searchsorted(start, found.first).astype(np.int32))
            columns = [rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(per_text, held)]
            yield pa.RecordBatch.from_arrays(
                [*columns, _collapsed(found, np.cumsum(edges[:-1]) > 0)], names=["doc_id", "runs", "collapsed"]
            )

    return documents.select("doc_id", "text").mapInArrow(collapse, _RUNS)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the one repeated most often, and checksums of runs and collapsed text.

    Of runs repeated equally often, the first counts, then the one of the smallest period.
    """
    # Runs come by start and period, so an earlier one gives way only to a strictly greater ratio.
    worse = lambda best, x: best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.aggregate("runs", none, lambda best, x: F.when(worse(best, x), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
