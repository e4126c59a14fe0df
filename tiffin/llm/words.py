"""Words of whole texts as 64-bit hashes, computed for a block of texts at once.

A block is the UTF-8 bytes of consecutive texts. The hash of a word is a
polynomial in its bytes, read off running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


_powers: dict[bool, np.ndarray] = {}


def powers(inverse: bool, size: int) -> np.ndarray:
    """The first powers of the hash's odd base, or of its inverse modulo 2 ** 64."""
    if inverse not in _powers or len(_powers[inverse]) < size:
        base = pow(_ODD, -1, 1 << 64) if inverse else _ODD
        out = np.full(1 << int(size).bit_length(), base, np.uint64)
        out[0] = 1
        _powers[inverse] = np.multiply.accumulate(out)
    return _powers[inverse][:size]


def _folded() -> np.ndarray:
    table = np.arange(256)
    table[65:91] += 32
    return table


FOLDED = _folded()
#: Bytes of words cut at ASCII white space alone, and of words of letters, digits and non-ASCII characters.
SPACED = ~np.isin(np.arange(256), [32, *range(9, 14)])
ALPHANUMERIC = (np.arange(256) >= 128) | np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(65, 91)])


@dataclass
class Words:
    """The words of a block: byte ranges, hashes, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The number within the block of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offset; a null text is empty."""
    texts = pa.array(texts, pa.large_binary()) if isinstance(texts, list) else texts.cast(pa.large_binary())
    texts = pa.concat_arrays([texts.fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED, folded: bool = True) -> Words:
    """Cut texts into runs of ``letters`` and hash each run, with A-Z lower-cased if ``folded``."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    values = BYTE_VALUES[FOLDED] if folded else BYTE_VALUES
    np.cumsum(values[data] * powers(False, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(True, len(data) + 1)[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def word_blocks(
    batches: Iterator[pa.RecordBatch], letters: np.ndarray = SPACED, folded: bool = True
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Consecutive rows of ``batches`` with the words of their ``text`` column."""
    for rows in row_blocks(batches):
        yield rows, words(*text_bytes(rows.column("text")), letters, folded)
    # A worker keeps its memory for the next task, which may be of another kind.
    pa.default_memory_pool().release_unused()


def row_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut to rows of about ``size`` bytes of ``text``; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and where each text's begin.

    A text of fewer words gives its whole sequence as one; one without words gives none.
    """
    counts = np.where(found.counts >= n, found.counts - n + 1, np.minimum(found.counts, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], counts)
    left = np.repeat(found.first[1:], counts) - at
    hashes = np.zeros(len(at), np.uint64)
    for i in range(n):
        there = left > i
        word = found.hashes[np.minimum(at + i, max(len(found.hashes) - 1, 0))]
        hashes = np.where(there, mix(hashes * np.uint64(_ODD) + word), hashes)
    return hashes, first
