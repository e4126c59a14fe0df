"""Alerts for orders that are still open some time after they were placed, over a stream of order rows.

The stream keeps a state per order: its earliest placement and delivery, and whether
it was ever closed. Time is told by the orders themselves, as the latest placement
seen. A watermark would discard rows that arrive late, which may correct an alert, so
timers are kept as a table instead: open orders whose time isn't up yet. It holds no
more than the orders of the last minutes.

Every micro-batch writes folders of its own under ``<store>``: ``waiting``, ``clock``,
and ``log`` with the alerts it raised or withdrew. A micro-batch that is run again
after a stop writes the same folders, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import delivery_minutes, is_delivered
from tiffin.operators.cleaning import CLEANED_TABLES_SQL, clean_orders
from tiffin.operators.delays import LATE_MINUTES

#: Statuses of orders on their way.
OPEN = ("Placed", "Out for Delivery")
_ORDER = "order_id long, placed_at timestamp_ntz, delivered_at timestamp_ntz"


def _order_states(orders: DataFrame) -> DataFrame:
    """Per order: earliest placement and delivery, latest placement, and whether all its rows have an open status."""
    return clean_orders(orders).groupBy("order_id").agg(
        F.min("order_time").alias("placed_at"),
        F.min(F.when(is_delivered(), F.col("delivered_time"))).alias("delivered_at"),
        F.max("order_time").alias("seen_at"),
        F.min(F.coalesce(F.col("status").isin(*OPEN), F.lit(False))).alias("open"),
    )


def _current(log: DataFrame) -> DataFrame:
    """The alerts that stand, from the log of those raised and withdrawn."""
    last = log.groupBy("order_id").agg(F.max_by(F.struct("raised", "placed_at", "delivered_at"), "batch").alias("last"))
    return last.where("last.raised").select("order_id", "last.placed_at", "last.delivered_at")


def late_order_alerts(orders: DataFrame, store: str, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Process the order rows that have arrived, and return the alerts that stand: order_id, placed_at and delivered_at.

    An order is late if it was open for more than ``late_minutes`` whole minutes.
    ``delivered_at`` is null while it is still open.
    """
    spark = orders.sparkSession
    log_schema = f"{_ORDER}, raised boolean, batch long"
    for name, schema in (("waiting", _ORDER), ("clock", "t timestamp_ntz"), ("log", log_schema)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store}/{name}/start")

    def log(before: int | None = None) -> DataFrame:
        rows = spark.read.schema(log_schema).parquet(f"{store}/log/*")
        return rows if before is None else rows.where(F.col("batch") < before)

    def previous(name: str, schema: str, batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{store}/{name}/{batch_id - 1 if batch_id else 'start'}")

    def apply(states: DataFrame, batch_id: int) -> None:
        states = states.persist()
        seen = states.agg(F.max("seen_at").alias("t")).unionAll(previous("clock", "t timestamp_ntz", batch_id)).agg(F.max("t").alias("t"))
        seen.coalesce(1).write.mode("overwrite").parquet(f"{store}/clock/{batch_id}")
        clock = F.lit(spark.read.parquet(f"{store}/clock/{batch_id}").first().t)

        def over(until: Column) -> Column:
            return F.coalesce(delivery_minutes(F.col("placed_at"), until) > late_minutes, F.lit(False))

        waiting = previous("waiting", _ORDER, batch_id).join(states, "order_id", "left_anti")
        unresolved = states.where("delivered_at IS NULL AND open AND placed_at IS NOT NULL").select(waiting.columns).unionAll(waiting)
        unresolved.where(~over(clock)).write.mode("overwrite").parquet(f"{store}/waiting/{batch_id}")
        late = unresolved.where(over(clock)).unionAll(states.where(over(F.col("delivered_at"))).select(waiting.columns))
        standing = _current(log(before=batch_id))
        same = [late[c].eqNullSafe(standing[c]) for c in waiting.columns]
        raised = late.join(standing, same, "left_anti").withColumn("raised", F.lit(True))
        corrected = standing.join(states.select("order_id"), "order_id", "left_semi").join(late.select("order_id"), "order_id", "left_anti")
        changes = raised.unionAll(corrected.withColumn("raised", F.lit(False))).withColumn("batch", F.lit(batch_id).cast("long"))
        changes.write.mode("overwrite").parquet(f"{store}/log/{batch_id}")
        states.unpersist()

    query = (
        _order_states(orders)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{store}/_checkpoint")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _current(log())


# Independent SQL (DuckDB) over the raw tables, for tests: what the alerts are once the whole table has arrived.
LATE_ORDER_ALERTS_SQL = f"""WITH {CLEANED_TABLES_SQL},
o AS (
  SELECT order_id, MIN(order_time) AS placed_at, MIN(delivered_time) FILTER (WHERE status = 'Delivered') AS delivered_at,
         bool_and(COALESCE(status IN ('Placed', 'Out for Delivery'), false)) AS is_open
  FROM co GROUP BY 1)
SELECT order_id, placed_at, delivered_at FROM o
WHERE date_sub('minute', placed_at,
  COALESCE(delivered_at, CASE WHEN is_open THEN (SELECT MAX(order_time) FROM co) END)) > 45"""
