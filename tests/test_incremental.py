"""Batch merges: the result does not depend on how rows were split into batches,
on batch order, or on a batch being applied twice, and a stopped run resumes."""

import glob
import os

from pyspark.sql import functions as F

from samples import data
from tiffin.operators.cleaning import clean_customers, clean_orders
from tiffin.operators.current import latest_state
from tiffin.plans.incremental import apply_order_batches, refresh_customer_behaviour
from tiffin.plans.inputs import typed_tables
from tiffin.sources.schemas import ORDERS, RAW_SCHEMAS


def by_status(orders):
    return [(f"status-{i}", orders.where(F.coalesce(F.col("status"), F.lit("?")).isin(*g))) for i, g in enumerate(
        [("Placed",), ("Out for Delivery",), ("Delivered",), ("Cancelled",)]
    )] + [("status-other", orders.where(~F.coalesce(F.col("status"), F.lit("?")).isin("Placed", "Out for Delivery", "Delivered", "Cancelled")))]


def by_year(orders):
    year = F.year("order_time")
    out = [(f"year-{y}", orders.where(year == y)) for y in (2022, 2023, 2024, 2025)]
    out.append(("year-other", orders.where(year.isNull() | ~year.isin(2022, 2023, 2024, 2025))))
    return out


def rows(df):
    return sorted(df.collect(), key=lambda r: r.order_id)


def test_current_orders_independent_of_batching(spark, scratch):
    orders = typed_tables(spark, data("odd")).orders
    expected = rows(latest_state(orders))
    a = apply_order_batches(spark, by_year(orders), os.path.join(scratch, "current_a"))
    b = apply_order_batches(spark, list(reversed(by_status(orders))), os.path.join(scratch, "current_b"))
    assert rows(a) == expected
    assert rows(b) == expected
    assert a.count() == orders.select("order_id").distinct().count()


def test_tasks_share_a_large_bucket(spark, scratch):
    order = F.col("id").alias("order_id")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[ORDERS].fields if f.name != "order_id"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = os.path.join(scratch, "one_bucket")
        assert apply_order_batches(spark, [("all", spark.range(500).select(order, *rest))], path, buckets=1).count() == 500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{path}/v=0/bucket=0/*.parquet")) > 1


def test_reapplying_and_resuming(spark, scratch):
    orders = typed_tables(spark, data("odd")).orders
    batches = by_year(orders)
    path = os.path.join(scratch, "current_resume")
    apply_order_batches(spark, batches[:2], path)
    resumed = rows(apply_order_batches(spark, batches, path))
    again = rows(apply_order_batches(spark, batches + batches[:1], path))
    assert resumed == again == rows(latest_state(orders))


def test_stale_placed_copy_never_undoes_delivery(spark, scratch):
    orders = typed_tables(spark, data("odd")).orders
    delivered = orders.where(F.col("status") == "Delivered").limit(50)
    stale = delivered.withColumn("status", F.lit("Placed")).withColumn("delivered_time", F.lit(None).cast("timestamp_ntz"))
    out = apply_order_batches(spark, [("d", delivered), ("s", stale)], os.path.join(scratch, "current_stale"))
    assert {r.status for r in out.collect()} == {"Delivered"}


def test_each_batch_is_computed_once(spark, scratch):
    orders = typed_tables(spark, data("odd")).orders
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            computed.add(b.num_rows)
            yield b

    batches = [(name, rows.mapInArrow(counted, rows.schema)) for name, rows in by_year(orders)]
    got = apply_order_batches(spark, batches, os.path.join(scratch, "computed_once"))
    assert rows(got) == rows(latest_state(orders))
    assert computed.value == orders.count()


def test_rows_without_an_order_id_stay_one_per_batch(spark, scratch):
    orders = typed_tables(spark, data("odd")).orders
    nameless = orders.where("order_id % 50 = 1").withColumn("order_id", F.lit(None).cast("long"))
    batches = [("a", orders.unionByName(nameless)), ("b", nameless.unionByName(nameless)), ("none", orders.limit(0))]
    got = apply_order_batches(spark, batches, os.path.join(scratch, "nameless"))
    assert got.where("order_id IS NULL").collect() == latest_state(nameless).collect() * 2
    assert rows(got.where("order_id IS NOT NULL")) == rows(latest_state(orders))


def file_times(path):
    """Time of each data file by name, of the version of each bucket that counts."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/v=*/bucket=*/part-*")}


def test_a_batch_writes_only_the_buckets_of_its_keys(spark, scratch):
    t = typed_tables(spark, data("odd"))
    customers, orders = clean_customers(t.customers), clean_orders(t.orders)
    one = orders.where("status = 'Delivered' AND customer_id IS NOT NULL").limit(1)
    for name, apply in (
        ("orders", lambda batches, path: apply_order_batches(spark, batches, path, buckets=8)),
        ("customers", lambda batches, path: refresh_customer_behaviour(spark, customers, batches, path, buckets=8)),
    ):
        path = os.path.join(scratch, f"buckets_{name}")
        apply([("all", orders)], path)
        before = file_times(path)
        result = apply([("all", orders), ("one", one)], path)
        after = file_times(path)
        assert before.items() <= after.items()
        assert len({os.path.dirname(f) for f in after.keys() - before.keys()}) == 1
        used = {os.path.dirname(f.split("file://")[-1]) for f in result.inputFiles()}
        assert len(used) == 8 and len([f for f in used if f in map(os.path.dirname, before)]) == 7
