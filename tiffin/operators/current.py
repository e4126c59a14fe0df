"""Latest state of each order, from rows that arrive repeated, stale or out of order.

The kept row of an order is the largest under a total order on rows: status
rank first (final statuses over 'Out for Delivery' over 'Placed' over
anything else), then the latest delivered time (missing last), then the
remaining columns as a tie-break.  Taking the largest is associative,
commutative and idempotent, so the current table does not depend on how rows
were split into batches, on batch order, or on a batch being applied twice;
and a stale 'Placed' copy can never replace a delivered order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.sources.schemas import ORDERS, RAW_SCHEMAS

# Status ranks for keeping the latest state; comparison is exact.
STATUS_RANK = (("Delivered", 3), ("Cancelled", 3), ("Out for Delivery", 2), ("Placed", 1))

ORDER_COLUMNS = RAW_SCHEMAS[ORDERS].fieldNames()


def status_rank(c: Column | None = None) -> Column:
    status = F.col("status") if c is None else c
    expr = None
    for value, rank in STATUS_RANK:
        cond = status == F.lit(value)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0))


def latest_state(orders: DataFrame) -> DataFrame:
    """One row per order id: the most advanced state among its rows (an aggregation, combined map-side)."""
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "delivered_time")]
    best = F.max(
        F.struct(
            status_rank().alias("_rank"),
            F.col("delivered_time").isNotNull().alias("_has_time"),
            "delivered_time",
            *rest,
        )
    ).alias("b")
    reduced = orders.groupBy("order_id").agg(best)
    return reduced.select("order_id", *[F.col(f"b.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"]).select(
        ORDER_COLUMNS
    )


def merge_current(current: DataFrame, batch: DataFrame, deal: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge a batch into the current table; both hold one row per order.

    ``deal`` adds the ``bucket`` and ``slice`` that follow from the order id and
    spreads rows over tasks by them. So rows move once, for merging and for writing,
    and leave sorted by bucket. Rows without an order id are all kept.
    """
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "delivered_time")]
    states = Window.partitionBy("bucket", "order_id", "slice").orderBy(
        status_rank().desc(), *[F.desc(c) for c in ("delivered_time", *rest)]
    )
    ranked = deal(current.unionByName(batch)).withColumn("_n", F.row_number().over(states))
    return ranked.where("_n = 1 OR order_id IS NULL").drop("_n")


# Independent SQL (DuckDB) over the raw tables, for tests: the kept row of each
# order is the first under the same ordering, written as a window.
_RANK_SQL = "CASE " + " ".join(f"WHEN status = '{v}' THEN {r}" for v, r in STATUS_RANK) + " ELSE 0 END"
UPSERT_CURRENT_ORDERS_SQL = f"""SELECT {', '.join(ORDER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_RANK_SQL} DESC, delivered_time IS NOT NULL DESC,
    delivered_time DESC NULLS LAST, customer_id DESC NULLS LAST, restaurant_id DESC NULLS LAST,
    partner_id DESC NULLS LAST, order_time DESC NULLS LAST, order_amount DESC NULLS LAST,
    delivery_fee DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM delivery_orders)
WHERE rn = 1"""
