"""Periodic runs against a plain search of all stretches and periods."""

import hashlib
import random
import re

import numpy as np
import pytest

from tiffin.llm import periodic

SCHEMA = "doc_id long, text string, runs int, label int"


def plain_runs(words: list[str], repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, found by walking along every period."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(shortest, repeats * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def texts() -> list[str | None]:
    """Invented rows of words with runs inside runs, at the edges, across white space of all kinds, and without any."""
    rng = random.Random(8)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a\ta \x0b a\na  a a ", "A a A a A a A a", "A a " * 3, "é é " * 9]
    for _ in range(150):
        words = rng.choices("ab", k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.choices("abcdefghij", k=rng.randint(1, 30))
            words[at:at] = (period * rng.randint(1, 9))[: rng.randint(1, 200)]
        out.append(rng.choice([" ", "\r\n", "  "]).join(words))
    prose = [f"w{rng.randrange(5000)}" for _ in range(30_000)]
    out.append(" ".join(prose + prose[-7000:] * 4 + ["end"] * 9))  # a very long text
    return out


TEXTS = texts()


def test_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(3)
    for size, letters in ((1, 1), (2, 1), (40, 1), (300, 2), (300, 40)):
        text = rng.integers(0, letters, size).astype(np.uint64)
        extend = periodic.Extensions(text)
        a, b = rng.integers(0, size, (2, 500))
        a, b = a[a != b], b[a != b]

        def plain(i, j):
            n = 0
            while max(i, j) + n < size and text[i + n] == text[j + n]:
                n += 1
            return n

        assert extend(a, b).tolist() == [plain(i, j) for i, j in zip(a, b, strict=True)]


@pytest.mark.parametrize(("repeats", "shortest"), [(4, 6), (2, 2), (3, 10)])
def test_runs_and_collapsed_texts_equal_a_plain_search(spark, repeats, shortest):
    chosen = TEXTS if repeats == 4 else TEXTS[:-1]
    table = spark.createDataFrame([(i // 2, x, 1, i) for i, x in enumerate(chosen)], SCHEMA).repartition(3)
    found = periodic.collapse_runs(table, repeats, shortest).collect()
    expected = []
    for i, text in enumerate(chosen):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, repeats, shortest) if i < len(TEXTS) - 1 else [(30_000 - 7000, 35_000, 7000), (58_000, 9, 1)]
        gone = {w for start, length, p in runs for w in range(start + p, start + length)}
        expected.append((i // 2, runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_report_names_the_most_repeated_run(spark):
    text = "a b a b a b a b x x x x x x x c d c d c d c d c d c d c d"
    rows = [(1, text, 0, 0), (2, None, 0, 0), (3, "y y y y y y z z z z z z", 0, 0)]
    found = {r.doc_id: r for r in periodic.run_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(found[1])[1:6] == (3, 8, 7, 1, 7000)
    assert found[1].runs_sha256 == digest("0,8,2\n8,7,1\n15,14,2\n")
    assert found[1].collapsed_sha256 == digest("a b x c d")
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(found[3])[1:6] == (2, 0, 6, 1, 6000)
    assert periodic.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
