"""Cleaning rules for the raw marketplace tables.

Each rule is a pure projection (no shuffle), except payment de-duplication,
which groups by order and amount.  ``clean_tables`` applies them in the order
the cleaning job uses; the order matters twice:

* cancelled orders lose their delivered time before the clock-error rule runs,
  so a cancelled order never becomes ``Data_Error``;
* the mean used to impute missing restaurant ratings is taken before low
  ratings are raised to 1, so it includes the out-of-range values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tiffin.functions import DATA_ERROR, is_cancelled, mean_half_up
from tiffin.functions.sql import mean_sql as mean_half_up_sql
from tiffin.sources.tables import Tables

# Fill-in values the cleaning job writes for missing feedback, city and gender.
NO_FEEDBACK = "No text feedback provided"
UNKNOWN_CITY = "Unknown"
OTHER_GENDER = "Other"
# Spellings of Bengaluru unified in customer cities, compared ignoring case.
BENGALURU_ALIASES = ("bangalore", "bengluru")
BENGALURU = "Bengaluru"


def _empty_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def is_backwards() -> Column:
    """Delivered before it was placed (both times present)."""
    return F.col("delivered_time") < F.col("order_time")


# --- orders -----------------------------------------------------------------

def clear_cancelled_delivery(orders: DataFrame) -> DataFrame:
    """Cancelled orders lose their delivered time."""
    return orders.withColumn(
        "delivered_time", F.when(is_cancelled(), F.lit(None)).otherwise(F.col("delivered_time"))
    )


def fill_delivery_fee(orders: DataFrame, value: str = "0.00") -> DataFrame:
    """A missing delivery fee becomes ``value``."""
    fee_type = orders.schema["delivery_fee"].dataType
    return orders.withColumn("delivery_fee", F.coalesce("delivery_fee", F.lit(Decimal(value)).cast(fee_type)))


def flag_time_anomalies(orders: DataFrame) -> DataFrame:
    """Orders delivered before placement get status ``Data_Error`` and no delivered time.

    Both columns are set in one projection: clearing the time first would erase
    the condition.
    """
    back = is_backwards()
    return orders.withColumns(
        {
            "status": F.when(back, F.lit(DATA_ERROR)).otherwise(F.col("status")),
            "delivered_time": F.when(back, F.lit(None)).otherwise(F.col("delivered_time")),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """All order rules in one projection: rule 1, then 2, then 3."""
    cleared = F.when(is_cancelled(), F.lit(None)).otherwise(F.col("delivered_time"))
    back = cleared < F.col("order_time")
    fee_type = orders.schema["delivery_fee"].dataType
    return orders.withColumns(
        {
            "delivered_time": F.when(back, F.lit(None)).otherwise(cleared),
            "delivery_fee": F.coalesce("delivery_fee", F.lit(Decimal("0.00")).cast(fee_type)),
            "status": F.when(back, F.lit(DATA_ERROR)).otherwise(F.col("status")),
        }
    )


# --- customers --------------------------------------------------------------

def fill_gender(customers: DataFrame, value: str = OTHER_GENDER) -> DataFrame:
    """Missing or empty gender becomes ``value``."""
    return customers.withColumn("gender", F.when(_empty_or_null("gender"), F.lit(value)).otherwise(F.col("gender")))


def fill_city(customers: DataFrame, value: str = UNKNOWN_CITY) -> DataFrame:
    """A missing city becomes ``value``; an empty city stays empty."""
    return customers.withColumn("city", F.coalesce("city", F.lit(value)))


def standardize_city(df: DataFrame, aliases: tuple[str, ...] = BENGALURU_ALIASES, canonical: str = BENGALURU) -> DataFrame:
    """Cities equal to an alias, ignoring case, become ``canonical``.  No trimming."""
    return df.withColumn(
        "city", F.when(F.lower("city").isin(*aliases), F.lit(canonical)).otherwise(F.col("city"))
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """All customer rules in one projection."""
    city = F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY))
    return customers.withColumns(
        {
            "gender": F.when(_empty_or_null("gender"), F.lit(OTHER_GENDER)).otherwise(F.col("gender")),
            "city": F.when(F.lower(city).isin(*BENGALURU_ALIASES), F.lit(BENGALURU)).otherwise(city),
        }
    )


# --- restaurants ------------------------------------------------------------

def mean_rating(restaurants: DataFrame) -> Column:
    """Mean of all non-null listed ratings, half-up to 2 decimals, as a scalar subquery."""
    return restaurants.agg(
        mean_half_up(F.sum("rating"), F.count("rating"), 2, value_scale=2, precision=10).alias("m")
    ).scalar()


def impute_rating(restaurants: DataFrame) -> DataFrame:
    """Missing listed ratings become the mean rating of the table."""
    return restaurants.withColumn(
        "rating", F.coalesce(F.col("rating"), mean_rating(restaurants)).cast(DecimalType(10, 2))
    )


def floor_rating(restaurants: DataFrame, low: str = "1.00") -> DataFrame:
    """Ratings below ``low`` become ``low``; there is no upper clamp."""
    lo = F.lit(Decimal(low)).cast(DecimalType(10, 2))
    return restaurants.withColumn("rating", F.when(F.col("rating") < lo, lo).otherwise(F.col("rating")))


def clean_restaurants(restaurants: DataFrame) -> DataFrame:
    """Impute, then floor, in one projection."""
    lo = F.lit(Decimal("1.00")).cast(DecimalType(10, 2))
    imputed = F.coalesce(F.col("rating"), mean_rating(restaurants)).cast(DecimalType(10, 2))
    return restaurants.withColumn("rating", F.when(imputed < lo, lo).otherwise(imputed))


# --- ratings ----------------------------------------------------------------

def fill_feedback(ratings: DataFrame, value: str = NO_FEEDBACK) -> DataFrame:
    """Missing or empty feedback becomes a fixed text; blank text is kept byte for byte."""
    return ratings.withColumn("feedback", F.when(_empty_or_null("feedback"), F.lit(value)).otherwise(F.col("feedback")))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    return fill_feedback(ratings)


# --- payments ---------------------------------------------------------------

def dedupe_payments(payments: DataFrame, keep_first: bool = False) -> DataFrame:
    """Remove repeated charges within each (order_id, amount) group.

    Default: payments are numbered by ``payment_id`` within their group and every
    id numbered above 1 is deleted with all its rows.  So a retry (a second id
    for the same order and amount) goes while the first id stays, and a payment
    whose row is repeated exactly loses every copy.

    ``keep_first=True`` keeps exactly one row per group: the smallest id.

    Both forms are aggregations (map-side combined, so a hot order cannot
    overload one task) rather than a window over each group.  Rows sharing a
    ``payment_id`` are copies, so the row of an id is known from any one of them.
    """
    cols = payments.columns
    keys = ["order_id", "amount"]
    if keep_first:
        first = payments.groupBy(*keys).agg(F.min(F.struct("payment_id", "payment_mode")).alias("p"))
        return first.select(F.col("p.payment_id").alias("payment_id"), "order_id", F.col("p.payment_mode").alias("payment_mode"), "amount").select(cols)
    copies = payments.groupBy("payment_id", "order_id", "amount", "payment_mode").agg(F.count(F.lit(1)).alias("copies"))
    lowest = copies.groupBy(*keys).agg(F.min(F.struct("payment_id", "copies", "payment_mode")).alias("p"))
    kept = lowest.where(F.col("p.copies") == 1)
    return kept.select(
        F.col("p.payment_id").alias("payment_id"), "order_id", F.col("p.payment_mode").alias("payment_mode"), "amount"
    ).select(cols)


# --- whole job --------------------------------------------------------------

def clean_tables(raw: Tables) -> Tables:
    """All cleaning rules over raw (or typed) tables; partners and behavior pass through."""
    return Tables(
        orders=lambda: clean_orders(raw.orders),
        customers=lambda: clean_customers(raw.customers),
        restaurants=lambda: clean_restaurants(raw.restaurants),
        partners=lambda: raw.partners,
        payments=lambda: dedupe_payments(raw.payments),
        ratings=lambda: clean_ratings(raw.ratings),
        behavior=lambda: raw.behavior,
    )


# (step, rule_name, table_name) of the cleaning job, in the order it applies them.
CLEANING_STEPS = (
    (1, "clear_cancelled_delivery", "delivery_orders"),
    (2, "fill_delivery_fee", "delivery_orders"),
    (3, "fill_gender", "customers"),
    (4, "fill_city", "customers"),
    (5, "standardize_city", "customers"),
    (6, "impute_rating", "restaurants"),
    (7, "fill_feedback", "ratings"),
    (8, "dedupe_payments", "payments"),
    (9, "floor_rating", "restaurants"),
    (10, "flag_time_anomalies", "delivery_orders"),
)


def changed_flag(step: int) -> str:
    return f"_changed_{step}"


def _tracked(df: DataFrame, rules: list[tuple[int, object, list[str]]]) -> DataFrame:
    """Apply ``rules`` in order, adding one boolean column per rule that says
    whether the rule changed the row (null-safe: null to null is no change)."""
    for step, rule, cols in rules:
        saved = {c: f"_before_{step}_{c}" for c in cols}
        df = rule(df.withColumns({saved[c]: F.col(c) for c in cols}))
        diff = None
        for c in cols:
            d = ~F.col(c).eqNullSafe(F.col(saved[c]))
            diff = d if diff is None else (diff | d)
        df = df.withColumn(changed_flag(step), diff).drop(*saved.values())
    return df


def tracked_cleaning(raw: Tables) -> Tables:
    """``clean_tables`` with a ``_changed_<step>`` column per rule on each changed table.

    Payments carry no flag: their rule deletes rows, so the job counts rows
    before and after instead.
    """
    return Tables(
        orders=_tracked(
            raw.orders,
            [
                (1, clear_cancelled_delivery, ["delivered_time"]),
                (2, fill_delivery_fee, ["delivery_fee"]),
                (10, flag_time_anomalies, ["status", "delivered_time"]),
            ],
        ),
        customers=_tracked(
            raw.customers,
            [(3, fill_gender, ["gender"]), (4, fill_city, ["city"]), (5, standardize_city, ["city"])],
        ),
        restaurants=_tracked(raw.restaurants, [(6, impute_rating, ["rating"]), (9, floor_rating, ["rating"])]),
        partners=raw.partners,
        payments=dedupe_payments(raw.payments),
        ratings=_tracked(raw.ratings, [(7, fill_feedback, ["feedback"])]),
        behavior=raw.behavior,
    )


# Independent SQL (DuckDB) over the raw tables: the cleaned tables as common
# table expressions, for tests that compare the Spark jobs with plain SQL.
# co: orders, cc: customers, cr: restaurants, cra: ratings, cp: payments,
# cpf: payments keeping the first id, cb: customer_behavior with typed money.
MONEY_TEXT_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]{{0,2}})?$') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(22,2)) END"
)

CLEANED_TABLES_SQL = f"""
co1 AS (
  SELECT order_id, customer_id, restaurant_id, partner_id, order_time,
         CASE WHEN status = 'Cancelled' THEN NULL ELSE delivered_time END AS delivered_time,
         order_amount, COALESCE(delivery_fee, CAST(0 AS DECIMAL(10,2))) AS delivery_fee, status
  FROM delivery_orders),
co AS (
  SELECT order_id, customer_id, restaurant_id, partner_id, order_time,
         CASE WHEN delivered_time < order_time THEN NULL ELSE delivered_time END AS delivered_time,
         order_amount, delivery_fee,
         CASE WHEN delivered_time < order_time THEN 'Data_Error' ELSE status END AS status
  FROM co1),
cc1 AS (
  SELECT customer_id, customer_name, COALESCE(city, 'Unknown') AS city,
         CASE WHEN gender IS NULL OR gender = '' THEN 'Other' ELSE gender END AS gender, signup_date
  FROM customers),
cc AS (
  SELECT customer_id, customer_name,
         CASE WHEN lower(city) IN ('bangalore', 'bengluru') THEN 'Bengaluru' ELSE city END AS city,
         gender, signup_date
  FROM cc1),
cr_mean AS (
  SELECT {mean_half_up_sql("SUM(rating)", "COUNT(rating)", 2, 2, 10)} AS m FROM restaurants),
cr1 AS (
  SELECT restaurant_id, restaurant_name, cuisine_type, city,
         CAST(COALESCE(rating, (SELECT m FROM cr_mean)) AS DECIMAL(10,2)) AS rating
  FROM restaurants),
cr AS (
  SELECT restaurant_id, restaurant_name, cuisine_type, city,
         CAST(CASE WHEN rating < 1 THEN 1 ELSE rating END AS DECIMAL(10,2)) AS rating
  FROM cr1),
cra AS (
  SELECT rating_id, order_id, customer_rating,
         CASE WHEN feedback IS NULL OR feedback = '' THEN 'No text feedback provided' ELSE feedback END AS feedback
  FROM ratings),
cp_numbered AS (
  SELECT payment_id, row_number() OVER (PARTITION BY order_id, amount ORDER BY payment_id) AS rn FROM payments),
cp AS (
  SELECT * FROM payments
  WHERE payment_id NOT IN (SELECT payment_id FROM cp_numbered WHERE rn > 1)),
cpf AS (
  SELECT payment_id, order_id, payment_mode, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, amount ORDER BY payment_id) AS rn FROM payments)
  WHERE rn = 1),
cb AS (
  SELECT customer_id, total_orders,
         {MONEY_TEXT_SQL.format(c="total_spending")} AS total_spending,
         {MONEY_TEXT_SQL.format(c="avg_order_value")} AS avg_order_value,
         last_order_days, churn_flag
  FROM customer_behavior)
"""

CLEAN_ORDERS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM co"
CLEAN_CUSTOMERS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM cc"
CLEAN_RESTAURANTS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM cr"
CLEAN_RATINGS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM cra"
DEDUPE_PAYMENTS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM cp"
DEDUPE_PAYMENTS_KEEP_FIRST_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM cpf"

# Rows each cleaning rule changes, counted rule by rule on the raw tables.
CLEAN_DELIVERY_DATA_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT 1 AS step, 'clear_cancelled_delivery' AS rule_name, 'delivery_orders' AS table_name,
       CAST(COUNT(*) FILTER (WHERE status = 'Cancelled' AND delivered_time IS NOT NULL) AS BIGINT) AS rows_changed
FROM delivery_orders
UNION ALL SELECT 2, 'fill_delivery_fee', 'delivery_orders', CAST(COUNT(*) FILTER (WHERE delivery_fee IS NULL) AS BIGINT) FROM delivery_orders
UNION ALL SELECT 3, 'fill_gender', 'customers', CAST(COUNT(*) FILTER (WHERE gender IS NULL OR gender = '') AS BIGINT) FROM customers
UNION ALL SELECT 4, 'fill_city', 'customers', CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 5, 'standardize_city', 'customers',
       CAST(COUNT(*) FILTER (WHERE lower(city) IN ('bangalore', 'bengluru') AND city <> 'Bengaluru') AS BIGINT) FROM cc1
UNION ALL SELECT 6, 'impute_rating', 'restaurants',
       CAST(COUNT(*) FILTER (WHERE rating IS NULL AND (SELECT m FROM cr_mean) IS NOT NULL) AS BIGINT) FROM restaurants
UNION ALL SELECT 7, 'fill_feedback', 'ratings', CAST(COUNT(*) FILTER (WHERE feedback IS NULL OR feedback = '') AS BIGINT) FROM ratings
UNION ALL SELECT 8, 'dedupe_payments', 'payments', CAST((SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM cp) AS BIGINT)
UNION ALL SELECT 9, 'floor_rating', 'restaurants', CAST(COUNT(*) FILTER (WHERE rating < 1) AS BIGINT) FROM cr1
UNION ALL SELECT 10, 'flag_time_anomalies', 'delivery_orders', CAST(COUNT(*) FILTER (WHERE delivered_time < order_time) AS BIGINT) FROM co1"""
