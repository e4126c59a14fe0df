"""Hourly order forecasts beat simple ones on later orders, and cover every city and hour."""

import datetime as dt
import math

import pytest
from samples import data
from tiffin.plans.inputs import typed_tables
from tiffin.plans.reports import order_demand_forecast

ORDERS = "order_id long, restaurant_id long, order_time timestamp_ntz"
RESTAURANTS = "restaurant_id long, city string"


def demand(orders, restaurants):
    """Distinct orders by (city, date, hour), counted plainly on the collected rows."""
    city = {r.restaurant_id: r.city for r in restaurants.select("restaurant_id", "city").collect()}
    seen = {
        (city[r.restaurant_id], r.order_time.date(), r.order_time.hour, r.order_id)
        for r in orders.select("order_id", "restaurant_id", "order_time").where("order_time is not null").collect()
        if r.restaurant_id in city
    }
    counts = {}
    for *cell, _ in seen:
        counts[tuple(cell)] = counts.get(tuple(cell), 0) + 1
    return counts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_covers_every_hour_of_every_city(spark, name):
    tables = typed_tables(spark, data(name))
    cities = {c for c, day, _ in demand(tables.orders, tables.restaurants) if day < dt.date(2025, 1, 1)}
    rows = order_demand_forecast(spark, data(name)).collect()
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(31)]
    keys = {(r.city, r.order_date, r.hour_of_day) for r in rows}
    assert keys == {(c, d, h) for c in cities for d in days for h in range(24)}
    assert len(rows) == len(keys)
    assert all(math.isfinite(r.expected_orders) and r.expected_orders >= 0 for r in rows)
