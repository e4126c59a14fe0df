"""Splitting documents by ids loses none, and finds every id."""

from tiffin.llm.lookup import split_by_ids


def test_ids_are_found_and_few_others(spark):
    documents = spark.createDataFrame([(i * 10**12 + i, f"text {i}", None) for i in range(2000)], "doc_id long, text string, __note string")
    ids = documents.where("text LIKE '%7'").select("doc_id")
    among, others = split_by_ids(documents, ids)
    found, rest = ({x.doc_id for x in part.collect()} for part in (among, others))
    wanted = {x.doc_id for x in ids.collect()}
    assert wanted <= found and len(found) <= len(wanted) + 5
    assert not found & rest and len(found | rest) == 2000
    assert among.columns == others.columns == documents.columns


def test_ids_of_another_width_and_missing_ids(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "doc_id int, text string")
    among, others = split_by_ids(documents, spark.createDataFrame([(2,)], "doc_id long"))
    assert [x.doc_id for x in among.collect()] == [2]
    assert others.count() == 2
    nothing = spark.createDataFrame([], "doc_id long")
    among, others = split_by_ids(documents, nothing)
    assert among.count() == 0 and others.count() == 3
