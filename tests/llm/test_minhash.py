"""Near copies against a comparison of all pairs, over made-up texts."""

import random
import re

from tiffin.llm import minhash

SCHEMA = "doc_id long, text string, key string, label int, n int, component_id long"


def texts() -> list[str | None]:
    """Invented prose: chains and clusters of near copies, exact copies, short, empty, null and very long texts."""
    rng = random.Random(6)
    lexicon = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(lexicon, k=n))
    out = [None, "", " \n\t", "One", "one", "two words", "Two  words", "two words more", prose(20_000), "to " * 300]
    for size in (12, 60, 200, 700):
        for _ in range(6):
            words = prose(size).split()
            out.append(" ".join(words))
            for _ in range(5):  # each a copy of the one before
                for _ in range(rng.randint(0, size // 60 + 1)):
                    words[rng.randrange(len(words))] = rng.choice(lexicon)
                out.append(rng.choice([" ", "\n"]).join(words))
    passage = prose(50)
    out += [f"{prose(40)} {passage} {prose(40)}" for _ in range(30)]
    return out + out[20:60:4]


def plain_groups(rows: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest id reachable, by comparing all pairs."""
    sets = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(len(words) - size + 1, min(len(words), 1)))}
    group = {i: i for i in rows}
    changed = True
    links = [
        (i, j)
        for i in sets
        for j in sets
        if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return {i: (len(sets[i]), group[i]) for i in rows}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = {i * 3 - 40: text for i, text in enumerate(texts())}
    table = spark.createDataFrame([(i, x, "k", 1, 2, 3) for i, x in rows.items()], SCHEMA).repartition(4)
    for size, percent in ((4, 80), (5, 80), (2, 90)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(table, size, percent).collect()}
        assert found == plain_groups(rows, size, percent)


def test_nothing_gives_nothing(spark):
    assert minhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = minhash.near_copies(spark.createDataFrame([(5, None, "", 0, 0, 0)], SCHEMA))
    assert [tuple(r) for r in alone.collect()] == [(5, 0, 5)]
