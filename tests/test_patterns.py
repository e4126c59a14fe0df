"""Patterns in orders and customers against plain versions, and against effects planted in invented rows."""

import datetime as dt
import itertools
import math
import os
import random
import re
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from samples import data
from tiffin.operators import  order_facts
from tiffin.plans import reports, streams
from tiffin.plans.inputs import cleaned_tables, typed_tables
from tiffin.sources.schemas import ORDERS


def cost(days):
    n, k = sum(d[0] for d in days), sum(d[1] for d in days)
    part = lambda x: x * math.log(x / n) if x else 0
    return 20 - 2 * (part(k) + part(n - k))


def near(a: str, b: str) -> bool:
    """Whether two names differ by one character at most."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_people(rows):
    held = defaultdict(set)
    for i, name, city in rows:
        name = " ".join((name or "").lower().split())
        if name and city not in ("", "Unknown"):
            held[city].add((name, i))
    person = {i: i for i, _, _ in rows}
    links = [(i, j) for x in held.values() for (a, i), (b, j) in itertools.combinations(x, 2) if near(a, b)]
    for _ in person:
        for i, j in links:
            person[i] = person[j] = min(person[i], person[j])
    sizes = Counter(person.values())
    return sorted((i, p, sizes[p]) for i, p in person.items())


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_people_of_the_sample_tables(spark, sample):
    rows = [tuple(r) for r in cleaned_tables(spark, data(sample)).customers.select("customer_id", "customer_name", "city").collect()]
    assert sorted(map(tuple, reports.link_customer_ids(spark, data(sample)).collect())) == plain_people(rows)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_paths_equal_an_exhaustive_count(spark, sample):
    orders, ratings = cleaned_tables(spark, data(sample)).orders.collect(), typed_tables(spark, data(sample)).ratings.collect()
    worst = defaultdict(lambda: 9)
    for r in ratings:
        if r.customer_rating is not None:
            worst[r.order_id] = min(worst[r.order_id], r.customer_rating)
    held, active = defaultdict(list), set()
    for o in orders:
        if o.customer_id is not None:
            held[o.customer_id, o.order_id].append(o)
            if o.status == "Delivered" and o.order_time and o.order_time >= dt.datetime(2024, 11, 2):
                active.add(o.customer_id)
    events = defaultdict(list)
    for (customer, order), rows in held.items():
        minutes = [(o.delivered_time - o.order_time).total_seconds() // 60 for o in rows if o.status == "Delivered" and o.order_time and o.delivered_time]
        kind = (
            "cancelled" if any(o.status == "Cancelled" for o in rows)
            else "badly rated" if worst[order] <= 2
            else "late" if any(m > 45 for m in minutes) else None
        )
        events[customer].append((min((o.order_time for o in rows if o.order_time), default=dt.datetime.min), order, kind))
    counts = Counter()
    for customer, own in events.items():
        kinds = [k for _, _, k in sorted(own) if k]
        paths = set()
        for k in kinds:
            paths |= {(*p, k) for p in paths if len(p) < 6} | {(k,)}
        for p in paths:
            counts[" > ".join(p), customer in active] += 1
    expected = {p: (counts[p, True] + counts[p, False], counts[p, False]) for p, _ in counts}
    expected = {p: n for p, n in expected.items() if n[0] * 20 >= len(events)}
    assert max(len(p.split(" > ")) for p in expected) < 6
    assert {r.path: (r.customers, r.churned_customers) for r in reports.churn_paths(spark, data(sample)).collect()} == expected


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path):
    """Files arrive one by one; runs in between see the alerts of that moment."""
    folder = tmp_path / f"{ORDERS}.parquet"
    os.makedirs(folder)
    schema = spark.read.parquet(f"{data('sf0.001')}/{ORDERS}.parquet").schema
    at = lambda m: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)

    def arrive(name, *rows):
        full = [(i, 1, 1, 1, placed, done, None, None, status) for i, status, placed, done in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(str(tmp_path / name))
        part = next(f for f in os.listdir(tmp_path / name) if f.startswith("part-"))
        shutil.copyfile(tmp_path / name / part, folder / f"{name}.parquet")
        return {r.order_id: r.delivered_at for r in streams.late_order_alerts(spark, str(tmp_path)).collect()}

    assert arrive("a", (1, "Placed", at(0), None), (2, "Placed", at(10), None), (3, "Delivered", at(0), at(50))) == {3: at(50)}
    assert arrive("b", (4, "Placed", at(46), None)) == {1: None, 3: at(50)}
    # The first was delivered in time, as a late row shows; the second's time is up; a stale row changes nothing.
    assert arrive("c", (1, "Delivered", at(0), at(30)), (5, "Placed", at(70), None), (3, "Placed", at(0), None)) == {2: None, 3: at(50)}
    assert arrive("d", (2, "Cancelled", at(10), None), (4, "Delivered", at(46), at(99))) == {3: at(50), 4: at(99)}
    assert {r.order_id for r in streams.late_order_alerts(spark, str(tmp_path)).collect()} == {3, 4}


def test_order_facts_do_not_sort_orders_by_restaurant_or_customer(spark, capsys):
    t = cleaned_tables(spark, data("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        order_facts.order_facts(t.orders, t.customers, t.restaurants, t.partners, t.ratings).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [restaurant_id" in plan and "ShuffledHashJoin [customer_id" in plan
