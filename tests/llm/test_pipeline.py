"""The corpus pipeline over made-up documents: what each stage keeps, odd columns, and runs that stop."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm import decontamination, jaccard, repeats
from tiffin.llm.storage import is_complete, resumed, shared_root

rng = random.Random(9)
LEXICON = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(800)]
prose = lambda n: " ".join(rng.choices(LEXICON, k=n))
CLASHING = "doc_id long, text string, bit int, document string, places string, spans int, row long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, poor texts of symbols, near copies, a shared passage, and one benchmark item."""
    folder = tmp_path_factory.mktemp("corpus")
    passage, item, original = prose(60), prose(40), prose(150)
    good = [prose(rng.randint(60, 200)) for _ in range(150)] + [f"{prose(70)} {passage} {prose(70)}" for _ in range(4)]
    good += [original, original + " end", f"{prose(90)} {item} {prose(90)}", None, ""]
    rows = [(i, text, 1) for i, text in enumerate(good)] + [(1000 + i, "$$ !! 0 " * rng.randint(20, 90), 0) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, quality int").createOrReplaceTempView("made_up")
    spark.sql("SELECT doc_id, text, 1 AS `bit` FROM made_up").write.parquet(f"{folder}/documents.parquet")
    spark.sql("SELECT doc_id, quality FROM made_up WHERE text <> ''").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("one", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), passage, item


def test_stages_keep_what_they_should(spark, corpus):
    folder, passage, item = corpus
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        seen[name] = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(i < 1000 for i in seen["quality"]) and len(seen["quality"]) >= 150
    assert seen["quality"].keys() - seen["near copies"].keys() == {155}
    assert sum(passage in x for x in seen["near copies"].values()) == 4
    assert sum(passage in x for x in seen["repeated passages"].values()) == 1
    assert item in seen["repeated passages"][156] and item not in seen["benchmark"][156]
    assert seen["benchmark"].keys() == seen["near copies"].keys()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == seen["benchmark"].keys()


def test_run_leaves_only_the_results_of_its_stages(spark, corpus):
    folder, *_ = corpus
    before = set(os.listdir(shared_root(spark).removeprefix("file://")))
    first = corpus_pipeline.run(spark, folder)
    new = set(os.listdir(shared_root(spark).removeprefix("file://"))) - before
    assert len(new) == 1 and next(iter(new)).startswith("corpus-")
    second = corpus_pipeline.run(spark, folder)
    assert first.drop("sequence_id", "offset").exceptAll(second.drop("sequence_id", "offset")).count() == 0
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_a_stage_that_was_stored_is_not_repeated(spark, tmp_path):
    path = f"file://{tmp_path}/stage"
    assert not is_complete(path)

    def fails():
        raise AssertionError

    assert resumed(lambda: spark.range(3), spark, path).count() == resumed(fails, spark, path).count() == 3


def test_other_columns_never_clash(spark):
    """Names that the operators use themselves."""
    passage = prose(30)
    rows = [(i, f"{prose(40)} {passage}", i, "d", "p", i, i) for i in range(12)]
    table = spark.createDataFrame([*rows, rows[3]], CLASHING)
    others = [c for c in table.columns if c != "text"]
    columns = [F.col(f"`{c}`") for c in others]
    expected = sorted(map(tuple, table.select(columns).collect()))
    benchmark = spark.createDataFrame([("one", passage)], "item_id string, text string")
    for result in (repeats.remove_repeats(table), decontamination.remove_benchmark(table.limit(12), benchmark, most=0.9)):
        assert result.columns == table.columns
        assert set(map(tuple, result.select(columns).collect())) == set(expected)
        assert sum(passage in r.text for r in result.collect()) <= 1
    kept = jaccard.one_of_each_group(table)
    assert sorted(map(tuple, kept.select(columns).collect())) == sorted(set(expected))
