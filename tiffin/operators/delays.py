"""Delivery-delay reports.

Order rows are aggregated by the join key (customer, restaurant or courier)
before they meet the dimension table.  Sums and counts distribute over the
join, so the result is the same as joining first, but the shuffle carries
one row per key instead of one per order, and a hot restaurant or customer
is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import delivery_minutes, is_delivered, mean_half_up, month_of, pct_half_up
from tiffin.functions.sql import mean_sql, pct_sql
from tiffin.operators.cleaning import CLEANED_TABLES_SQL

LATE_MINUTES = 45


def delivered_minutes(orders: DataFrame, *keys: str) -> DataFrame:
    """Delivered orders with their key columns and whole delivery minutes ``m``."""
    return orders.where(is_delivered()).select(*keys, delivery_minutes().alias("m"))


def minutes_by(orders: DataFrame, key: str, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Per key: delivered rows ``n``, minute sum ``s``, non-null minutes ``k``, late rows ``late``."""
    return delivered_minutes(orders, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("m").alias("s"),
        F.count("m").alias("k"),
        F.count_if(F.col("m") > late_minutes).alias("late"),
    )


def slowest_restaurants(orders: DataFrame, restaurants: DataFrame, k: int = 5, by_id: bool = False) -> DataFrame:
    """Top ``k`` restaurants by mean delivery minutes (4 decimals), slowest first.

    By default namesake restaurants are merged by name; ``by_id=True`` keeps
    them apart and also outputs the id.
    """
    per = minutes_by(orders, "restaurant_id")
    joined = per.join(restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id")
    keys = ["restaurant_id", "restaurant_name"] if by_id else ["restaurant_name"]
    g = joined.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("k").alias("k"))
    out = g.select(*keys, mean_half_up("s", "k", 4).alias("avg_delivery_time"))
    tie = "restaurant_id" if by_id else "restaurant_name"
    return out.orderBy(F.desc_nulls_last("avg_delivery_time"), F.asc(tie)).limit(k)


def partner_delivery_times(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Mean delivery minutes per courier who delivered, slowest first; the id is not output."""
    per = minutes_by(orders, "partner_id")
    joined = per.join(partners.select("partner_id", "partner_name", "vehicle_type"), "partner_id")
    return joined.select(
        "partner_name",
        "vehicle_type",
        mean_half_up("s", "k", 2).alias("avg_delivery_time_minutes"),
        "partner_id",
    ).orderBy(F.desc_nulls_last("avg_delivery_time_minutes"), "partner_id").drop("partner_id")


def city_delays(orders: DataFrame, customers: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Per customer city: delivered orders, mean minutes, orders over ``late_minutes`` and their share."""
    per = minutes_by(orders, "customer_id", late_minutes)
    joined = per.join(customers.select("customer_id", "city"), "customer_id")
    g = joined.groupBy("city").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("k").alias("k"), F.sum("late").alias("late")
    )
    return g.select(
        "city",
        F.col("n").cast("bigint").alias("total_delivered_orders"),
        mean_half_up("s", "k", 2).alias("avg_delivery_time"),
        F.col("late").cast("bigint").alias("delayed_orders_count"),
        pct_half_up("late", "n", 2).alias("delay_percentage"),
    ).orderBy(F.desc_nulls_last("delay_percentage"), "city")


def monthly_delay_trend(orders: DataFrame) -> DataFrame:
    """Monthly mean delivery minutes beside the previous month present and the change.

    The ``lag`` window is unpartitioned, which is safe because it runs over one
    row per month, after aggregation.
    """
    g = delivered_minutes(orders, month_of().alias("order_month")).groupBy("order_month").agg(
        F.sum("m").alias("s"), F.count("m").alias("k")
    )
    a = g.select("order_month", mean_half_up("s", "k", 2).alias("avg_delivery_time"))
    w = Window.orderBy(F.asc_nulls_first("order_month"))
    prev = F.lag("avg_delivery_time").over(w)
    return a.select(
        "order_month",
        "avg_delivery_time",
        prev.alias("previous_month_avg"),
        (F.col("avg_delivery_time") - prev).cast("decimal(21,2)").alias("month_over_month_change"),
    ).orderBy(F.asc_nulls_first("order_month"))


def vehicle_delay_share(
    orders: DataFrame, customers: DataFrame, partners: DataFrame, late_minutes: int = LATE_MINUTES
) -> DataFrame:
    """Per customer city, each vehicle type's late deliveries and share of the city's late deliveries."""
    late = delivered_minutes(orders, "customer_id", "partner_id").where(F.col("m") > late_minutes)
    per = late.groupBy("customer_id", "partner_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(partners.select("partner_id", "vehicle_type"), "partner_id").join(
        customers.select("customer_id", "city"), "customer_id"
    )
    g = joined.groupBy("city", "vehicle_type").agg(F.sum("n").alias("n"))
    city_total = F.sum("n").over(Window.partitionBy("city"))
    return g.select(
        "city",
        "vehicle_type",
        F.col("n").cast("bigint").alias("delayed_orders"),
        pct_half_up(F.col("n"), city_total, 2).alias("delay_share_pct"),
    ).orderBy("city", F.desc("delayed_orders"), "vehicle_type")


def delivery_time_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Median and 90th percentile of delivery minutes per customer city, exactly.

    Minutes are whole numbers with a small range, so the job builds a
    per-city histogram of minute values (an aggregation) and walks its
    cumulative counts; the value of rank ``ceil(p * n)`` is the quantile.  No
    city's orders are ever gathered in one place, only its histogram.
    """
    d = delivered_minutes(orders, "customer_id").where(F.col("m").isNotNull())
    per = d.groupBy("customer_id", "m").agg(F.count(F.lit(1)).alias("c"))
    hist = per.join(customers.select("customer_id", "city"), "customer_id").groupBy("city", "m").agg(
        F.sum("c").alias("c")
    )
    w = Window.partitionBy("city").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("city", "m", F.sum("c").over(w).alias("cum"), F.sum("c").over(Window.partitionBy("city")).alias("n"))
    p50 = F.ceil(F.col("n") * F.lit(0.5).cast("decimal(2,1)"))
    p90 = F.ceil(F.col("n") * F.lit(0.9).cast("decimal(2,1)"))
    return cum.groupBy("city").agg(
        F.max("n").cast("bigint").alias("orders_with_time"),
        F.min(F.when(F.col("cum") >= p50, F.col("m"))).cast("bigint").alias("p50_minutes"),
        F.min(F.when(F.col("cum") >= p90, F.col("m"))).cast("bigint").alias("p90_minutes"),
    )


def compare_city_delivery_times(orders: DataFrame, restaurants: DataFrame, cities: tuple[str, ...] = ("Delhi", "Pune")) -> DataFrame:
    """Mean delivery minutes of delivered orders from restaurants in the chosen restaurant cities."""
    per = minutes_by(orders, "restaurant_id")
    chosen = restaurants.where(F.col("city").isin(*cities)).select("restaurant_id", "city")
    g = per.join(chosen, "restaurant_id").groupBy("city").agg(F.sum("s").alias("s"), F.sum("k").alias("k"))
    return g.select("city", mean_half_up("s", "k", 2).alias("avg_delivery_time")).orderBy("city")


# Independent SQL (DuckDB) over the raw tables, for tests.
_D = "date_sub('minute', o.order_time, o.delivered_time)"

SLOWEST_RESTAURANTS_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT r.restaurant_name, {mean_sql(f'SUM({_D})', f'COUNT({_D})', 4)} AS avg_delivery_time
FROM co o JOIN cr r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'Delivered'
GROUP BY r.restaurant_name
ORDER BY avg_delivery_time DESC NULLS LAST, r.restaurant_name ASC NULLS FIRST
LIMIT 5"""

SLOWEST_RESTAURANTS_BY_ID_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT r.restaurant_id, r.restaurant_name, {mean_sql(f'SUM({_D})', f'COUNT({_D})', 4)} AS avg_delivery_time
FROM co o JOIN cr r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'Delivered'
GROUP BY r.restaurant_id, r.restaurant_name
ORDER BY avg_delivery_time DESC NULLS LAST, r.restaurant_id ASC
LIMIT 5"""

PARTNER_DELIVERY_TIMES_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT p.partner_name, p.vehicle_type, {mean_sql(f'SUM({_D})', f'COUNT({_D})', 2)} AS avg_delivery_time_minutes
FROM co o JOIN delivery_partners p ON o.partner_id = p.partner_id
WHERE o.status = 'Delivered'
GROUP BY p.partner_id, p.partner_name, p.vehicle_type"""

CITY_DELAYS_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT c.city,
       CAST(COUNT(*) AS BIGINT) AS total_delivered_orders,
       {mean_sql(f'SUM({_D})', f'COUNT({_D})', 2)} AS avg_delivery_time,
       CAST(SUM(CASE WHEN {_D} > 45 THEN 1 ELSE 0 END) AS BIGINT) AS delayed_orders_count,
       {pct_sql(f'SUM(CASE WHEN {_D} > 45 THEN 1 ELSE 0 END)', 'COUNT(*)', 2)} AS delay_percentage
FROM co o JOIN cc c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered'
GROUP BY c.city"""

MONTHLY_DELAY_TREND_SQL = f"""WITH {CLEANED_TABLES_SQL},
g AS (
  SELECT strftime(o.order_time, '%Y-%m') AS order_month,
         {mean_sql(f'SUM({_D})', f'COUNT({_D})', 2)} AS a
  FROM co o WHERE o.status = 'Delivered' GROUP BY 1)
SELECT order_month, a AS avg_delivery_time,
       lag(a) OVER (ORDER BY order_month ASC NULLS FIRST) AS previous_month_avg,
       CAST(a - lag(a) OVER (ORDER BY order_month ASC NULLS FIRST) AS DECIMAL(21,2)) AS month_over_month_change
FROM g"""

VEHICLE_DELAY_SHARE_SQL = f"""WITH {CLEANED_TABLES_SQL},
g AS (
  SELECT c.city, p.vehicle_type, COUNT(*) AS n
  FROM co o JOIN cc c ON o.customer_id = c.customer_id JOIN delivery_partners p ON o.partner_id = p.partner_id
  WHERE o.status = 'Delivered' AND {_D} > 45
  GROUP BY c.city, p.vehicle_type)
SELECT city, vehicle_type, CAST(n AS BIGINT) AS delayed_orders,
       {pct_sql('n', 'SUM(n) OVER (PARTITION BY city)', 2)} AS delay_share_pct
FROM g"""

DELIVERY_TIME_QUANTILES_SQL = f"""WITH {CLEANED_TABLES_SQL},
d AS (
  SELECT c.city, {_D} AS m FROM co o JOIN cc c ON o.customer_id = c.customer_id
  WHERE o.status = 'Delivered' AND {_D} IS NOT NULL),
r AS (
  SELECT city, m, row_number() OVER (PARTITION BY city ORDER BY m) AS rn, COUNT(*) OVER (PARTITION BY city) AS n FROM d)
SELECT city, CAST(MAX(n) AS BIGINT) AS orders_with_time,
       CAST(MAX(CASE WHEN rn = (n + 1) // 2 THEN m END) AS BIGINT) AS p50_minutes,
       CAST(MAX(CASE WHEN rn = (9 * n + 9) // 10 THEN m END) AS BIGINT) AS p90_minutes
FROM r GROUP BY city"""

COMPARE_CITY_DELIVERY_TIMES_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT r.city, {mean_sql(f'SUM({_D})', f'COUNT({_D})', 2)} AS avg_delivery_time
FROM co o JOIN cr r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'Delivered' AND r.city IN ('Delhi', 'Pune')
GROUP BY r.city"""
