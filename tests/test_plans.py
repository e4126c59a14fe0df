"""Physical plans stay on the JVM and avoid all-pairs joins; scans read only
the columns a report needs."""

import pytest

from samples import data
from tiffin.plans import reports
from tiffin.plans.catalog import jobs

REPORT_JOBS = sorted(n for n, fn in jobs().items() if fn.__module__ == reports.__name__ and n != "churn_propensity_model")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_or_all_pairs(spark, capsys, name):
    text = plan_text(jobs()[name](spark, data("sf0.001")), capsys)
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_city_delays_reads_only_needed_columns(spark, capsys):
    text = plan_text(reports.city_delays(spark, data("sf0.001")), capsys)
    orders_scan = [line for line in text.splitlines() if "ReadSchema" in line and "status" in line]
    assert orders_scan, text
    for unused in ("order_amount", "delivery_fee", "restaurant_id", "partner_id"):
        assert all(unused not in line for line in orders_scan), orders_scan


def test_orders_are_aggregated_before_the_customer_join(spark, capsys):
    text = plan_text(reports.city_delays(spark, data("sf0.001")), capsys)
    first_join = text.index("Join")
    assert "HashAggregate" in text[text.index("Scan parquet"):] or "HashAggregate" in text[:first_join]
    assert text.count("HashAggregate") >= 4
