"""The wide order table behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import delivery_minutes, is_delivered, mean_half_up
from tiffin.functions.sql import mean_sql, minutes_sql
from tiffin.operators.cleaning import CLEANED_TABLES_SQL
from tiffin.operators.delays import LATE_MINUTES

# Statuses of orders that are still under way.
UNDER_WAY = ("Placed", "Out for Delivery")

#: Order rows that one task compares.
ROWS_PER_TASK = 200_000


def without_stale_rows(orders: DataFrame) -> DataFrame:
    """Distinct order rows, less those still under way whose order has an outcome too."""
    # Comparing rows takes many times their stored size in memory.
    orders = orders.repartition(orders.count() // ROWS_PER_TASK + 1, "order_id")
    under_way = F.col("status").isin(*UNDER_WAY)
    ended = orders.where(~under_way).select("order_id").distinct()
    rows = orders.distinct()
    return rows.where(~under_way).unionByName(rows.where(under_way).join(ended, "order_id", "left_anti"))


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    partners: DataFrame,
    ratings: DataFrame,
    late_minutes: int = LATE_MINUTES,
) -> DataFrame:
    """One row per order row, with what is known of its customer, restaurant, courier and rating.

    Unknown ids leave their columns null, and repeated keys never multiply an order.
    """
    stars = (
        ratings.groupBy("order_id", "rating_id")
        .agg(F.max("customer_rating").alias("stars"))
        .groupBy("order_id")
        .agg(F.sum("stars").alias("s"), F.count("stars").alias("k"))
        .select("order_id", mean_half_up("s", "k", 2, value_scale=2).alias("avg_rating"))
    )
    cities = customers.groupBy("customer_id").agg(F.min("city").alias("customer_city"))
    places = restaurants.select(
        "restaurant_id", "restaurant_name", "cuisine_type", F.col("city").alias("restaurant_city")
    ).dropDuplicates(["restaurant_id"])
    couriers = partners.select("partner_id", "vehicle_type").dropDuplicates(["partner_id"])
    # Hashing what is joined spares sorting the orders, of which one restaurant or customer may have very many.
    return (
        without_stale_rows(orders)
        .join(stars, "order_id", "left")
        .join(places.hint("shuffle_hash"), "restaurant_id", "left")
        .join(couriers.hint("shuffle_hash"), "partner_id", "left")
        .join(cities.hint("shuffle_hash"), "customer_id", "left")
        .withColumn("delivery_minutes", F.when(is_delivered(), delivery_minutes()).cast("bigint"))
        .select(
            "order_id",
            "customer_id",
            "restaurant_id",
            "partner_id",
            "order_time",
            "delivered_time",
            "status",
            "order_amount",
            "delivery_fee",
            "delivery_minutes",
            (F.col("delivery_minutes") > late_minutes).alias("late"),
            "customer_city",
            "restaurant_name",
            "cuisine_type",
            "restaurant_city",
            "vehicle_type",
            "avg_rating",
        )
    )


# Independent SQL (DuckDB) over the raw tables, for tests.  A customer listed
# with several cities shows the first in order.
BUILD_ORDER_FACTS_SQL = f"""WITH {CLEANED_TABLES_SQL},
d AS (SELECT DISTINCT * FROM co),
u AS (SELECT *, bool_or(status NOT IN ('Placed', 'Out for Delivery')) OVER (PARTITION BY order_id) AS ended FROM d),
o AS (SELECT * EXCLUDE (ended), CASE WHEN status = 'Delivered' THEN {minutes_sql()} END AS delivery_minutes
      FROM u WHERE NOT (ended AND status IN ('Placed', 'Out for Delivery'))),
s AS (SELECT order_id, {mean_sql('SUM(customer_rating)', 'COUNT(customer_rating)', 2, 2)} AS avg_rating
      FROM (SELECT DISTINCT rating_id, order_id, customer_rating FROM cra) GROUP BY order_id),
c AS (SELECT customer_id, MIN(city) AS customer_city FROM cc GROUP BY customer_id),
r AS (SELECT DISTINCT restaurant_id, restaurant_name, cuisine_type, city AS restaurant_city FROM cr)
SELECT o.order_id, o.customer_id, o.restaurant_id, o.partner_id, order_time, delivered_time, status, order_amount, delivery_fee,
       delivery_minutes, delivery_minutes > 45 AS late, customer_city, restaurant_name, cuisine_type, restaurant_city,
       vehicle_type, avg_rating
FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN r ON o.restaurant_id = r.restaurant_id
LEFT JOIN delivery_partners p ON o.partner_id = p.partner_id LEFT JOIN s ON o.order_id = s.order_id"""
