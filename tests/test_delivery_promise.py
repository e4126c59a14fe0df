"""Predicted delivery minutes beat the median of past deliveries, and cover every order."""

import pytest
from pyspark.sql import functions as F
from samples import data

from tiffin.functions import delivery_minutes, is_delivered
from tiffin.plans.inputs import cleaned_tables
from tiffin.plans.reports import delivery_time_model


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_beats_the_median(spark, name):
    orders = cleaned_tables(spark, data(name)).orders
    predicted = delivery_time_model(spark, data(name))
    minutes = orders.where(is_delivered()).select("order_id", "order_time", "delivered_time", delivery_minutes().alias("m"))
    median = minutes.where("delivered_time < '2025-01-01'").agg(F.median("m")).first()[0]
    errors = (
        minutes.where("order_time >= '2025-01-01' and order_time < '2025-02-01' and m is not null")
        .join(predicted, "order_id")
        .agg(F.avg(F.abs(F.col("m") - F.col("predicted_minutes"))), F.avg(F.abs(F.col("m") - median)))
        .first()
    )
    assert errors[0] < errors[1]


def test_covers_every_order_placed(spark):
    orders = cleaned_tables(spark, data("odd")).orders
    placed = orders.where("order_time >= '2025-01-01' and order_time < '2025-02-01'").select("order_id").distinct().count()
    rows = delivery_time_model(spark, data("odd")).collect()
    assert len(rows) == len({r.order_id for r in rows}) == placed
    assert all(r.predicted_minutes > 0 for r in rows)
