"""Declared schemas of the seven marketplace tables and the rules they must obey.

Raw schemas describe the extracts as delivered (the imported customer snapshot
carries money as text).  Typed schemas are what ``conform_types`` produces.
All columns are nullable: constraints are audited, never enforced on write.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = "delivery_orders"
CUSTOMERS = "customers"
RESTAURANTS = "restaurants"
PARTNERS = "delivery_partners"
PAYMENTS = "payments"
RATINGS = "ratings"
BEHAVIOR = "customer_behavior"

TABLE_NAMES = (ORDERS, CUSTOMERS, RESTAURANTS, PARTNERS, PAYMENTS, RATINGS, BEHAVIOR)

MONEY = DecimalType(12, 2)
FEE = DecimalType(10, 2)
STARS = DecimalType(10, 2)
TOTAL_MONEY = DecimalType(22, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    ORDERS: _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("restaurant_id", LongType()),
        ("partner_id", LongType()),
        ("order_time", TimestampNTZType()),
        ("delivered_time", TimestampNTZType()),
        ("order_amount", MONEY),
        ("delivery_fee", FEE),
        ("status", StringType()),
    ),
    CUSTOMERS: _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("city", StringType()),
        ("gender", StringType()),
        ("signup_date", DateType()),
    ),
    RESTAURANTS: _schema(
        ("restaurant_id", LongType()),
        ("restaurant_name", StringType()),
        ("cuisine_type", StringType()),
        ("city", StringType()),
        ("rating", STARS),
    ),
    PARTNERS: _schema(
        ("partner_id", LongType()),
        ("partner_name", StringType()),
        ("vehicle_type", StringType()),
        ("joining_date", DateType()),
    ),
    PAYMENTS: _schema(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("payment_mode", StringType()),
        ("amount", MONEY),
    ),
    RATINGS: _schema(
        ("rating_id", LongType()),
        ("order_id", LongType()),
        ("customer_rating", STARS),
        ("feedback", StringType()),
    ),
    BEHAVIOR: _schema(
        ("customer_id", LongType()),
        ("total_orders", LongType()),
        ("total_spending", StringType()),
        ("avg_order_value", StringType()),
        ("last_order_days", IntegerType()),
        ("churn_flag", IntegerType()),
    ),
}

# Columns whose text is converted on load, and the type they become.
CONVERTED_COLUMNS: dict[str, dict[str, DecimalType]] = {
    BEHAVIOR: {"total_spending": TOTAL_MONEY, "avg_order_value": TOTAL_MONEY},
}

TYPED_SCHEMAS: dict[str, StructType] = {
    name: StructType(
        [
            StructField(f.name, CONVERTED_COLUMNS.get(name, {}).get(f.name, f.dataType), True)
            for f in schema.fields
        ]
    )
    for name, schema in RAW_SCHEMAS.items()
}

# Declared rules.  Primary keys: (table, column).
PRIMARY_KEYS = (
    (CUSTOMERS, "customer_id"),
    (PARTNERS, "partner_id"),
    (ORDERS, "order_id"),
    (RESTAURANTS, "restaurant_id"),
    (RATINGS, "rating_id"),
)

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    (BEHAVIOR, "customer_id", CUSTOMERS, "customer_id"),
    (ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    (ORDERS, "restaurant_id", RESTAURANTS, "restaurant_id"),
    (ORDERS, "partner_id", PARTNERS, "partner_id"),
    (RATINGS, "order_id", ORDERS, "order_id"),
)

NOT_NULL = (
    (BEHAVIOR, "avg_order_value"),
    (BEHAVIOR, "last_order_days"),
    (CUSTOMERS, "customer_name"),
    (CUSTOMERS, "city"),
    (PARTNERS, "partner_name"),
)

# Allowed values: (table, column, values).
DOMAINS = ((BEHAVIOR, "churn_flag", (0, 1)),)

# Text length limits in characters: (table, column, limit).
LENGTH_LIMITS = (
    (CUSTOMERS, "customer_name", 100),
    (CUSTOMERS, "city", 50),
    (PARTNERS, "partner_name", 100),
    (ORDERS, "status", 100),
    (RESTAURANTS, "cuisine_type", 100),
    (RESTAURANTS, "city", 100),
    (RATINGS, "feedback", 500),
)

# Keys checked for repeats before cleaning: (table, column).  Ratings are not checked.
DUPLICATE_KEY_CHECKS = (
    (BEHAVIOR, "customer_id"),
    (CUSTOMERS, "customer_id"),
    (PARTNERS, "partner_id"),
    (ORDERS, "order_id"),
    (PAYMENTS, "payment_id"),
    (RESTAURANTS, "restaurant_id"),
)
