"""Subword token ids of whole texts, with a cache of words already encoded.

The vocabulary files handled here treat white space only as a separator, so the
ids of a text are those of its words in order. Words repeat far more often than
texts, and each worker passes a word to the tokenizer once.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

END_ID = 1
#: Some 70 MB. Most words of a large corpus occur once, and the frequent ones are among the first to be met.
CACHED_WORDS = 250_000
#: The first words of a full cache, which stay.
KEPT_WORDS = 100_000
BLOCK_BYTES = 8 << 20
_encoders: dict[int, Encoder] = {}


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; the default is the word-level vocabulary in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer, kept with its cache from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


class _Shapes(dict):
    """The form in which the model sees a letter, by its code point, asked of the tokenizer once per letter."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(letter)))
        self[letter] = "".join(x for x, _ in pieces)
        return self[letter]


class _Words(dict):
    """Ids of words, found by ``encode`` when a word is first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class Encoder:
    """Encodes texts as ids, each text followed by an end id.

    ``cache`` holds the ids of words as little-endian 32-bit integers, so a text
    is a join of byte strings. Closing punctuation and plain words take a short
    way, where a trial at the start shows that the tokenizer allows it.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.end = self._bytes([end_id])
        a, b, both = map(self._whole, ("a", "b", "a b"))
        if both != a + b:
            raise ValueError("the tokenizer gives white space a meaning of its own")
        self.fold = bytes.lower if self._whole("A") == a else bytes
        closing = [c for c in string.punctuation if c != "'" and self._whole(f"a{c}{c}") == a + self._whole(c + c)]
        self.closing = "".join(closing).encode()
        self.shapes = _Shapes(self.tokenizer)
        letters = string.ascii_lowercase + "\u00e9\u00df"
        self.joins_letters = self._plain(letters) == self._whole(letters)
        self.specials = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters: dict[str, bool] = {}
        self.cache = _Words(self._word)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's ids, end id included."""
        cache, ids = self.cache, []
        if len(cache) > CACHED_WORDS:
            kept = list(islice(cache.items(), KEPT_WORDS))
            cache.clear()
            cache.update(kept)
        for text in texts:
            special = any(x in text for x in self.specials)
            words = (text if special else self.fold(text)).split()
            if special:
                marked = {word for word in words if any(x in word for x in self.specials)}
                cache.update((word, self._whole(word.decode())) for word in marked.difference(cache))
            ids.append(b"".join(map(cache.__getitem__, words)) + self.end)
        return np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    def _word(self, word: bytes) -> bytes:
        if self.joins_letters and word.isalpha() and word.islower():
            return self._plain(word.decode())
        stem = word.rstrip(self.closing)
        text = stem.decode()
        # A letter may end in a combining mark once it is normalised, which would join the punctuation.
        if text and stem != word and text[-1].isalpha() and self._stays_letter(text[-1]):
            return self.cache[stem] + self.cache[word[len(stem) :]]
        text = word.decode()
        if self.joins_letters and text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            return self._plain(text)
        return self._whole(text)

    def _stays_letter(self, letter: str) -> bool:
        if letter not in self.letters:
            self.letters[letter] = self.tokenizer.normalizer.normalize_str(letter)[-1:].isalpha()
        return self.letters[letter]

    def _plain(self, text: str) -> bytes:
        return self._bytes([x.id for x in self.model.tokenize(text.translate(self.shapes))])

    def _whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()


def encoded(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of (doc_id, text) rows: doc ids, all token ids, and ids per document; a null text is empty."""
    encode = encoder(definition).encode
    for batch in batches:
        doc_ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).fill_null("")
        for rows in blocks(texts):
            yield doc_ids[rows], *encode(texts[rows].cast(pa.binary()).to_pylist())


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``size`` bytes; a longer text stands alone."""
    ends = np.cumsum(texts.cast(pa.binary()).to_pandas().str.len().to_numpy(np.int64)) if len(texts) else []
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield slice(first, last)
        first = last
