"""Small inputs with known answers: thresholds, nulls, ties and rule order."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tiffin.functions import ratio_half_up
from tiffin.operators import cleaning, delays
from tiffin.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, RATINGS, RAW_SCHEMAS, RESTAURANTS


def ts(h, m, s=0, day=6):
    return dt.datetime(2024, 1, day, h, m, s)


def orders_df(spark, rows):
    full = [
        (oid, cust, 1, 1, placed, delivered, Decimal("100.00"), None, status)
        for oid, cust, status, placed, delivered in rows
    ]
    return spark.createDataFrame(full, RAW_SCHEMAS[ORDERS])


def customers_df(spark, rows):
    return spark.createDataFrame(
        [(cid, name, city, gender, dt.date(2021, 1, 1)) for cid, name, city, gender in rows], RAW_SCHEMAS[CUSTOMERS]
    )


@pytest.fixture
def seven_orders(spark):
    rows = [
        (1, 1, "Delivered", ts(10, 0, 30), ts(10, 46, 10)),
        (2, 1, "Delivered", ts(10, 0), ts(10, 46)),
        (3, 1, "Cancelled", ts(10, 0), ts(9, 0)),
        (4, 1, "Delivered", ts(10, 0), ts(9, 59, 59)),
        (5, 1, "Delivered", ts(23, 50), ts(0, 20, day=7)),
        (6, 1, "Delivered", ts(10, 0), None),
        (7, 1, "Delivered", ts(10, 0), ts(10, 0)),
    ]
    return orders_df(spark, rows)


def test_order_cleaning_rules(spark, seven_orders):
    out = {r.order_id: r for r in cleaning.clean_orders(seven_orders).collect()}
    assert out[3].status == "Cancelled" and out[3].delivered_time is None
    assert out[4].status == "Data_Error" and out[4].delivered_time is None
    assert out[6].status == "Delivered" and out[6].delivered_time is None
    assert all(r.delivery_fee == Decimal("0.00") for r in out.values())


def test_cleaning_is_idempotent(spark, seven_orders):
    once = cleaning.clean_orders(seven_orders)
    assert sorted(once.collect()) == sorted(cleaning.clean_orders(once).collect())
    cust = customers_df(
        spark, [(1, "A", None, None), (2, "B", "", ""), (3, "C", "bangalore", "Female"), (4, "D", "Pune ", "Male")]
    )
    c1 = cleaning.clean_customers(cust)
    assert sorted(c1.collect()) == sorted(cleaning.clean_customers(c1).collect())
    cities = {r.customer_id: (r.city, r.gender) for r in c1.collect()}
    assert cities == {1: ("Unknown", "Other"), 2: ("", "Other"), 3: ("Bengaluru", "Female"), 4: ("Pune ", "Male")}


def test_all_null_ratings_stay_null(spark):
    r = spark.createDataFrame([(1, "R", "Thai", "Pune", None)], RAW_SCHEMAS[RESTAURANTS])
    assert cleaning.clean_restaurants(r).collect()[0].rating is None


def test_payment_dedupe_both_modes(spark):
    rows = [(1, 10, 100), (2, 10, 100), (3, 10, 50), (4, 11, 70), (4, 11, 70), (5, 12, None), (6, 12, None)]
    p = spark.createDataFrame(
        [(i, o, "UPI", None if a is None else Decimal(a)) for i, o, a in rows], RAW_SCHEMAS[PAYMENTS]
    )
    assert sorted(r.payment_id for r in cleaning.dedupe_payments(p).collect()) == [1, 3, 5]
    assert sorted(r.payment_id for r in cleaning.dedupe_payments(p, keep_first=True).collect()) == [1, 3, 4, 5]


def _history(spark, rated_newest=True):
    # Newest first: delivered, cancelled twice, delivered four times; all rated 4 stars.
    statuses = ["Delivered", "Cancelled", "Cancelled", "Delivered", "Delivered", "Delivered", "Delivered"]
    orders = orders_df(spark, [(i + 1, 1, s, ts(20 - i, 0), None) for i, s in enumerate(statuses)])
    first = 0 if rated_newest else 1
    ratings = spark.createDataFrame(
        [(100 + i, i + 1, Decimal("4.00"), "ok") for i in range(first, len(statuses))], RAW_SCHEMAS[RATINGS]
    )
    customers = customers_df(spark, [(1, "A", "Pune", "Male")])
    return orders, ratings, customers


def test_ratio_half_up_matches_exact_decimal(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**15, 10**15), rng.randint(1, 10**9)) for _ in range(2000)]
    pairs += [(1, 2), (-1, 2), (5, 2), (3, 8), (0, 5), (2075070, 4000), (7, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", ratio_half_up("a", "b", 2).alias("r"), ratio_half_up(F.col("a"), F.col("b"), 2).alias("c")).collect()
    for row in got:
        assert row.r == row.c
        if row.b == 0:
            assert row.r is None
            continue
        exact = (Decimal(row.a) / Decimal(row.b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if abs(row.a) < 10**18 else None
        q = (Decimal(abs(row.a)) * 100 * 2 + row.b) // (2 * row.b)
        expected = (q * (1 if row.a >= 0 else -1)) / Decimal(100)
        assert row.r == expected, (row.a, row.b)
        if exact is not None and abs(row.a) < 10**12:
            assert row.r == exact, (row.a, row.b)


def test_repartitioning_changes_nothing(spark):
    from samples import data

    from tiffin.plans.inputs import cleaned_tables

    t = cleaned_tables(spark, data("odd"))
    base = sorted(delays.city_delays(t.orders, t.customers).collect())
    shuffled = sorted(delays.city_delays(t.orders.repartition(13, "order_id"), t.customers.repartition(3)).collect())
    assert base == shuffled


