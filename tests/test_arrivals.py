"""New files are later arrivals; a replaced or removed one starts a new generation."""

import os
import shutil

from samples import data
from tiffin.plans import streams
from tiffin.sources.arrivals import arrivals
from tiffin.sources.schemas import ORDERS


def test_arrivals_follow_the_files(spark, tmp_path):
    table = tmp_path / "in" / f"{ORDERS}.parquet"
    os.makedirs(table)
    sample = f"{data('sf0.001')}/{ORDERS}.parquet"
    find = lambda: arrivals(spark, str(tmp_path / "in"), ORDERS, str(tmp_path / "log"))
    shutil.copyfile(sample, table / "a.parquet")
    first = find()
    assert (first.generation, list(first.files)) == (0, [0]) and find() == first
    shutil.copyfile(sample, table / "b.parquet")
    second = find()
    assert (second.generation, [len(x) for x in second.files.values()]) == (0, [1, 1]) and find() == second
    rows = second.read(spark, ORDERS)
    assert rows[0].count() == rows[1].count() > 0
    os.utime(table / "a.parquet", (1, 1))
    third = find()
    assert (third.generation, [len(x) for x in third.files.values()]) == (1, [2])
    os.remove(table / "b.parquet")
    assert find().generation == 2


def test_streams_start_anew_when_a_file_is_replaced(spark, tmp_path):
    folder, sample = tmp_path / "tables", f"{data('sf0.001')}/{ORDERS}.parquet"
    os.makedirs(folder)
    shutil.copyfile(sample, folder / f"{ORDERS}.parquet")
    cancelled = lambda: sum(r.total_cancellations for r in streams.stream_cancellations_by_hour(spark, str(folder)).collect())
    expected = spark.read.parquet(sample).where("status = 'Cancelled'").count()
    assert cancelled() == cancelled() == expected > 5
    few = spark.read.parquet(sample).where("status = 'Cancelled'").limit(5)
    few.toPandas().to_parquet(folder / f"{ORDERS}.parquet", coerce_timestamps="us")
    assert cancelled() == 5
