"""Corpus operators against plain versions of themselves, over small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.llm import (
    decontamination,
    jaccard,
    language_model,
    packing,
    quality,
    repeats,
    search,
    sharding,
    token_files,
    warc,
)
from tiffin.llm.keys import bucket_count
from tiffin.llm.storage import shared_folder

SCHEMA = "doc_id long, text string, places string, label int, __n int"


def texts() -> list[str | None]:
    """Invented prose with near copies, a shared passage, repeated lines, and empty, null and very long texts."""
    rng = random.Random(5)
    lexicon = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(lexicon, k=n))
    original, passage = prose(120).split(), prose(40)
    out = [None, "", " \n\t", "One", "one", "two words", "Two  words", prose(9000), "to " * 300]
    for edits in range(24):
        copy = original.copy()
        for _ in range(edits // 3):
            copy[rng.randrange(len(copy))] = rng.choice(lexicon)
        out.append(" ".join(copy))
    out += [" ".join(original)] * 5 + [f"{prose(30)}\n{passage}, {prose(20)}" for _ in range(8)]
    for n in range(5, 16):
        short = prose(n)
        out += [short, short.upper(), f"{short} {rng.choice(lexicon)}"]
    return out


TEXTS = texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 - 20, x, "x", i, i) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ids() -> dict[int, str]:
    return {i * 7 - 20: x or "" for i, x in enumerate(TEXTS)}


def spaced(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def token_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    known = token_ids.__dict__
    if "tokenizer" not in known:
        known["tokenizer"] = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*known["tokenizer"].encode(text, add_special_tokens=False).ids, 1]


def test_ids_of_random_texts_equal_the_tokenizers():
    """Letters that change when lower-cased, combining marks and punctuation in any order."""
    from tiffin.llm.tokens import encoder, tokenizer_json

    rng = random.Random(11)
    letters = "aAbzé\u0130\u0131\u1e9eßΣς\u0301\u0307\u0345_-.,!?'\"()#@/0 9 \u00a0\u2014\uac00\u1100\u1161字"
    chosen = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20_000)]
    ids, counts = encoder(tokenizer_json()).encode([x.encode() for x in chosen])
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert [x for x, y in zip(chosen, found, strict=True) if token_ids(x) != y] == []


def test_a_full_cache_keeps_the_words_met_first(monkeypatch):
    from tiffin.llm import tokens

    monkeypatch.setattr(tokens, "CACHED_WORDS", 5)
    monkeypatch.setattr(tokens, "KEPT_WORDS", 3)
    encoder = tokens.Encoder(tokens.tokenizer_json())
    encoder.encode([b"the of and", b"some rare, words here"])
    ids, _ = encoder.encode([b"the rare"])
    assert list(encoder.cache) == [b"the", b"of", b"and", b"rare"]
    assert ids.tolist() == token_ids("the rare")


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_come_back(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(values, bits), bits, 1000) == values).all()


def test_token_files_hold_every_text_in_order(spark, documents, nothing):
    folder = shared_folder(spark, "test-ids")
    shards = token_files.write_token_files(documents, folder).collect()
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_digests(spark, folder, shards).collect()}
    start, expected = 0, {}
    for doc_id, text in sorted(ids().items()):
        own = token_ids(text)
        expected[doc_id] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    assert found == expected
    assert token_files.write_token_files(nothing, folder).count() == 0
    assert token_files.read_token_digests(spark, folder, []).count() == 0


@pytest.mark.parametrize("text", ["İstanbul İ é", "don't <|endoftext|> <|ENDOFTEXT|>", "a…, b≠ x²!! 12ab.", "日本語。Σας"])
def test_cached_words_encode_like_whole_texts(text):
    from tiffin.llm.tokens import encoder, tokenizer_json

    assert encoder(tokenizer_json()).encode([text.encode()])[0].tolist() == token_ids(text)


def test_groups_equal_all_pairs(documents, nothing):
    sets = {}
    for i, text in ids().items():
        own = spaced(text)
        sets[i] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {i: i for i in sets}
    similar = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    links = [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}
    assert jaccard.similar_documents(nothing).count() == 0


def test_search_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 6).astype(float).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 360)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>").repartition(4)
    table = table.select("vec_id", search.quantised(F.col("e"), 1).alias("values"))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search.best_products(table, F.col("vec_id") % 20 == 0).collect()}
    vectors = {i: np.array(x) for i, x in rows if i < 400}
    expected = {}
    for q in range(0, 360, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == expected
    assert search.best_products(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("part_bytes", [1 << 24, 200])
def test_benchmark_passages_equal_a_plain_search(spark, documents, nothing, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    known = [x for x in ids().values() if len(x.split()) > 8]
    items = [("a", " ".join(known[1].split()[5:30])), ("b", known[-1].upper()), ("c", "One."), ("d", None), ("e", "- -"), (None, "x"), ("a2", known[30])]
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for i, text in ids().items():
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item) if name else []
            size = min(10, len(item))
            for passage in {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else ():
                for k in range(len(own) - size + 1):
                    if tuple(own[k : k + size]) == passage:
                        hit |= set(range(k, k + size))
                        names.add(name)
        expected[i] = (len(own), len(hit), names)
    found = decontamination.benchmark_matches(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), set(r["items"])) for r in found} == expected
    clean = decontamination.remove_benchmark(documents, benchmark)
    assert clean.columns == documents.columns
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert set(kept) == {i for i, (n, hit, _) in expected.items() if 2 * hit <= n}
    assert all(kept[i] == ids()[i] for i in kept if ids()[i] and not expected[i][1])
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).where(F.size("items") > 0).count() == 0


def test_shards_hold_equal_shares_and_mostly_stay(documents):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer, strict=True)) < 1009 / 4
    placed = sharding.place(documents, F.col("doc_id"), names, 1009)
    assert placed.count() == len(TEXTS)
    assert all(r.shard == names[table[r.slot]] for r in placed.collect())


def test_archives_come_back_with_revisits(spark):
    long, url = "é" * 80, "http://a.example/x y\r\nz"
    rows = [(3, url, long), (1, None, long), (2, url, "short"), (5, url, "short"), (4, url, None), (9, "", long), (6, url, "<p>\r\n\r\nWARC/1.1")]
    rows += [(7, url, "<br>\n" * 400_000), (8, url, "<br>\n" * 400_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    pages = pages.withColumns({x: F.lit(0) for x in ("doc_id", "digest", "refers_to", "payload")})
    folder = shared_folder(spark, "test-warc")
    names = [r.archive for r in warc.write_archives(pages, folder).collect()]
    found = {r.page_id: r for r in warc.read_archives(spark, folder, names).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.refers_to} == {3: ("revisit", 1), 8: ("revisit", 7), 9: ("revisit", 1)}
    assert {i: r.payload_digest for i, r in found.items()} == {i: hashlib.sha256((x or "").encode()).hexdigest() for i, _, x in rows}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len((x or "").encode()) for i, _, x in rows}
    assert all(r.intact for r in found.values())
    assert warc.write_archives(pages.limit(0), folder).count() == 0


def test_repeated_pages_are_archived_as_often_as_they_occur(spark):
    long, other = "a" * 200, "b" * 200
    rows = [(1, "u", long), (1, "u", long), (2, "u", long), (2, "u", long), (2, "u", other), (3, "u", other)]
    found = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    kinds = Counter((r.page_id, r.digest == hashlib.sha256(long.encode()).hexdigest(), r.refers_to) for r in found)
    assert kinds == {(1, True, None): 2, (2, True, 1): 2, (2, False, None): 1, (3, False, 2): 1}


def test_sequences_have_no_gaps_and_hold_every_piece(documents, nothing):
    rows = packing.pack(documents, 128).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.length.groupby(rows.sequence_id).cumsum() - rows.length == rows.offset).all()
    assert rows.length.groupby(rows.sequence_id).sum().max() <= 128
    assert rows.length.groupby(rows.doc_id).sum().to_dict() == {i: len(token_ids(x)) for i, x in ids().items()}
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 128 + 1
    assert packing.pack(nothing).count() == 0


def test_sequences_hold_the_token_ids(documents):
    packed = packing.pack(documents.unionAll(documents.where("text = 'One'")), 128)
    rows, found = packed.orderBy("doc_id", "start").collect(), {}
    for r in rows:
        assert len(r.ids) == r.length
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert found == {i: token_ids(x) * (2 if x == "One" else 1) for i, x in ids().items()}
    sums = {(r.sequence_id, r.offset): zlib.crc32(np.array(r.ids, "<u4")) for r in rows}
    assert len(sums) == len(rows)
    assert {(r.sequence_id, r.offset): r.ids_crc32 for r in packing.with_checksums(packed).collect()} == sums


def test_fitted_counts_are_not_negative_and_fit():
    a, x = packing.patterns(12, 3), None
    x = packing.nonnegative_least_squares(a, a @ np.arange(a.shape[1], dtype=float))
    assert (x >= 0).all() and np.allclose(a @ x, a @ np.arange(a.shape[1]))


def test_language_model_counts_and_beats_its_base(documents, nothing):
    learns = F.col("doc_id") % 3 != 0
    found = {r.doc_id: r for r in language_model.interpolated_scores(documents, learns).collect()}
    tokens = {i: [*spaced(x), None] for i, x in ids().items()}
    counts = Counter(x for i, own in tokens.items() if i % 3 for x in own)
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for i, own in tokens.items():
        base = sum(np.log10((counts[x] + 1) / size) for x in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert found[i].base_score == pytest.approx(base)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert language_model.interpolated_scores(nothing, learns).count() == 0


def test_language_model_scores_equal_a_plain_sum(documents, monkeypatch):
    """With given weights and many small buckets."""
    weights = np.linspace(0, 0.9, language_model.CLASSES)
    monkeypatch.setattr(language_model, "mixture_weights", lambda *_: weights)
    monkeypatch.setattr(language_model, "bucket_count", lambda x: bucket_count(x, 2000))
    found = {r.doc_id: r.score for r in language_model.interpolated_scores(documents, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [None, *spaced(x), None] for i, x in ids().items()}
    words = Counter(x for i, own in tokens.items() if i % 3 for x in own[1:])
    pairs = Counter(x for i, own in tokens.items() if i % 3 for x in zip(own, own[1:]))
    size = words.total() + len(words) + 1
    for i, own in tokens.items():
        score = 0
        for before, word in zip(own, own[1:]):
            weight = weights[int(np.ceil(np.log2(words[before] + 1)))]
            score += np.log10((1 - weight) * (words[word] + 1) / size + weight * pairs[before, word] / max(words[before], 1))
        assert found[i] == pytest.approx(score, abs=1e-6 * len(own))


def test_learned_weight_makes_held_out_words_likeliest():
    rng = np.random.default_rng(3)
    codes, times, size = np.arange(0, language_model.SPAN * language_model.COARSE, 40), rng.integers(1, 900, 52), 1 << 40
    kind = language_model.SPAN * language_model.COARSE * 5
    codes[-1] = language_model.SPAN * language_model.COARSE - 1
    ratio = np.where(codes == codes[-1], 0, np.exp2(40 - codes / language_model.COARSE))
    grid = np.linspace(0.001, 0.999, 999)
    best = grid[np.argmax([np.log(1 - w + w * ratio) @ times for w in grid])]
    assert language_model.mixture_weights(codes + kind, times, size)[5] == pytest.approx(best, abs=0.002)


def test_classifier_tells_held_out_texts_apart(spark, nothing):
    rng = random.Random(2)
    # Made up: good texts are plain words, poor ones shout or repeat themselves.
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 90)))
    poor = lambda: rng.choice([lambda: good().upper().replace(" ", "!! "), lambda: f"{good()[:5]} " * 60])()
    rows = [(i, poor() if i % 4 == 0 else good(), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (-1, None, None), (-2, "", 7)], "doc_id long, text string, quality int")
    machine = quality.trained_on(table, table.select("doc_id", "quality"))
    scored = quality.score(table, machine).join(table, "doc_id").withColumn("held_out", quality.held_out()).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.held_out and r.quality in (0, 1)]
    assert sum((r.score >= 0.3) == r.quality for r in tested) > 0.95 * len(tested)
    assert quality.score(nothing, machine).count() == 0
    assert quality.score(table, quality.train(table.limit(0))).count() == 402


def test_factorisation_machine_equals_a_sum_over_pairs():
    """Also with metadata, known and unknown."""
    import pyarrow as pa

    from tiffin.llm.words import word_blocks

    machine = quality.FactorisationMachine(("size",))
    machine.weights[:, 0] = np.random.default_rng(1).normal(0, 1, len(machine.weights))
    rows = pa.RecordBatch.from_pydict({"text": ["some words and some more", "", None, "A b! 7"], "size": [24.0, None, 0.0, float("nan")]})
    ((rows, found),) = word_blocks(iter([rows]))
    x = quality.features(found, quality.metadata_ranges(rows, machine.metadata))
    for i, score in enumerate(machine.judge(rows, found)):
        part = slice(x.first[i], x.first[i + 1])
        weights, values = machine.weights[x.ids[part]].astype(float), x.values[part].astype(float)
        margin = machine.bias + weights[:, 0] @ values
        for a in range(len(values)):
            for b in range(a):
                margin += weights[a, 1:] @ weights[b, 1:] * values[a] * values[b]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-5)


def test_repeated_passages_equal_a_plain_scan(documents, nothing):
    seen, expected = set(), {}
    for i, text in sorted(ids().items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            passage = data[p : p + 100]
            if passage in seen:
                gone[p : p + 100] = True
            seen.add(passage)
        expected[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = repeats.without_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    whole = {r.doc_id: r.text for r in repeats.remove_repeats(documents).select("doc_id", "text").collect()}
    assert {i: x or "" for i, x in whole.items()} == {i: x.decode(errors="ignore") for i, (_, _, x) in expected.items()}
    assert repeats.without_repeats(nothing).count() == 0


def test_rows_of_equal_id_lose_no_text(spark):
    rng = random.Random(3)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, "short")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, repeats.remove_repeats(table).collect())) == sorted([(1, ""), *rows[1:]])
    left = repeats.without_repeats(table).select("doc_id", F.col("kept").cast("string")).collect()
    assert sorted(map(tuple, left)) == sorted([(1, ""), *rows[1:]])
    assert sorted(map(tuple, jaccard.one_of_each_group(table).collect())) == sorted(rows[1:])
