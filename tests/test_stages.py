"""The full run stores every output once, a rerun reuses complete outputs, and
outputs left incomplete by a stop are written again."""

import glob
import os
import shutil
import tempfile

import pytest

from samples import data
from tiffin.plans import stages
from tiffin.sources.schemas import TABLE_NAMES
from tiffin.sources.tables import STORE_CONF


@pytest.fixture()
def own_store(spark):
    before = spark.conf.get(STORE_CONF, None)
    spark.conf.set(STORE_CONF, tempfile.mkdtemp(prefix="store-"))
    yield spark.conf.get(STORE_CONF)
    if before is None:
        spark.conf.unset(STORE_CONF)
    else:
        spark.conf.set(STORE_CONF, before)


def part_times(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(path, "part-*"))}


def test_run_stores_everything_and_reruns_only_what_is_missing(spark, own_store):
    folder = data("sf0.001")
    first = {(r.stage, r.output): (r.stage, r.rows, r.path) for r in stages.run_all_reports(spark, folder).collect()}
    assert {("audit", "audit_constraints"), ("features", "customer_behaviour"), ("report", "city_delays")} <= set(first)
    assert sum(1 for s, _, _ in first.values() if s == "typed") == 7
    assert sum(1 for s, _, _ in first.values() if s == "clean") == 5

    kept = first[("report", "city_delays")][2]
    stamp = part_times(kept)
    records = stages.completed_outputs(spark, folder)
    assert kept in records.complete()

    # A stop between writing and recording leaves the group incomplete.
    reports = {p for s, _, p in first.values() if s == "report"}
    records._record("reports", dict.fromkeys(reports, False))
    assert not reports & records.complete()

    second = {(r.stage, r.output): (r.stage, r.rows, r.path) for r in stages.run_all_reports(spark, folder).collect()}
    assert second == first
    assert reports <= records.complete()
    assert part_times(kept) != stamp

    stamp = part_times(kept)
    third = {(r.stage, r.output): (r.stage, r.rows, r.path) for r in stages.run_all_reports(spark, folder).collect()}
    assert third == first
    assert part_times(kept) == stamp


def test_a_stop_while_replacing_an_output_leaves_it_incomplete(spark, own_store):
    def stop():
        raise RuntimeError("stopped")

    records = stages.completed_outputs(spark, data("sf0.001"))
    with pytest.raises(RuntimeError):
        records.write_group("some", {"a": stop})
    assert records.complete() == set()
    records.write_group("some", {"a": lambda: 1, "b": lambda: 2})
    assert records.complete() == {"a", "b"}
    with pytest.raises(RuntimeError):
        records.write_group("some", {"a": stop}, force=True)
    assert records.complete() == {"b"}
    assert records.write_group("some", {"a": lambda: 3, "b": stop}) == [3]


def test_results_follow_a_changed_input(spark, own_store, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in TABLE_NAMES:  # contents only: the samples may be read-only
        shutil.copyfile(f"{data('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    orders = os.path.join(folder, "delivery_orders.parquet")
    before = {r.output: r.rows for r in stages.run_all_reports(spark, folder).collect()}
    few = spark.createDataFrame(spark.read.parquet(orders).limit(10).collect(), spark.read.parquet(orders).schema)
    few.write.parquet(str(tmp_path / "few"))
    part = glob.glob(str(tmp_path / "few" / "part-*"))
    os.remove(orders)
    os.mkdir(orders)
    for f in part:
        shutil.copy(f, orders)
    after = {r.output: r.rows for r in stages.run_all_reports(spark, folder).collect()}
    assert before["delivery_orders"] > 10 == after["delivery_orders"]
    changed = {r.step: r.rows_changed for r in stages.clean_delivery_data(spark, folder).collect()}
    assert changed[1] + changed[2] <= 20
    anomalies = {r.stage: r.anomalies for r in spark.read.parquet(stages.anomalies_path(spark, folder)).collect()}
    assert anomalies["before"] <= 10 and anomalies["after"] == 0
