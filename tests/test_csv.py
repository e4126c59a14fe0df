"""The CSV load keeps every text as it is, tells null from empty, and counts what does not convert.

The rows are made up for the test.
"""

from tiffin.plans.stages import load_csv_tables, loaded_path
from tiffin.sources.schemas import RAW_SCHEMAS, TABLE_NAMES

RATINGS = (
    "rating_id,order_id,customer_rating,feedback\n"
    '1,10,4.50,"late, but ""hot"""\n'
    '2,11,\\N,""\n'
    "3,12,many,\\N\n"
    '4,13,1.00," two\r\nlines \\ é"\n'
)


def test_texts_nulls_and_lost_values(spark, tmp_path):
    for name in TABLE_NAMES:
        header = ",".join(RAW_SCHEMAS[name].fieldNames()) + "\n"
        (tmp_path / f"{name}.csv").write_bytes((RATINGS if name == "ratings" else header).encode())
    for _ in range(2):
        totals = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_csv_tables(spark, str(tmp_path)).collect()}
        rows = spark.read.parquet(loaded_path(spark, str(tmp_path), "ratings")).orderBy("rating_id").collect()
        assert [r.feedback for r in rows] == ['late, but "hot"', "", None, " two\r\nlines \\ é"]
        assert [r.customer_rating and float(r.customer_rating) for r in rows] == [4.5, None, None, 1.0]
    assert totals["ratings", "customer_rating"] == (4, 2, 0, 1, 0)
    assert totals["ratings", "feedback"] == (4, 1, 1, 0, 15 + 15)
    assert totals["customers", "city"] == (0, 0, 0, 0, 0)
