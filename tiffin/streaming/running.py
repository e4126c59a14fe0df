"""Running reports over order and payment streams.

Each job reads a folder as a file stream, cleans every arriving row with the
same row rules as the batch job, and keeps its result current:

* Aggregating jobs keep one state row per report key (city, hour or month)
  without a watermark, so a row arriving long after its month still counts
  in that month.  Their key spaces are small and bounded, which keeps the
  state small.  Each micro-batch writes the complete result table.
* The payment de-duplication keeps no state at all: every micro-batch
  reduces its own rows to one per (order, amount) and writes them into its
  own folder of a log; the stored table is the same reduction over the log,
  which gives the lowest payment id whatever the arrival order.

Progress lives in a checkpoint folder.  After a stop, a restart resumes from
the last committed micro-batch; a batch that was cut short is run again and
writes the same output, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import delivery_minutes, hour_of, is_cancelled, is_delivered, mean_half_up, month_of, pct_half_up
from tiffin.operators.cleaning import CLEANED_TABLES_SQL, clean_orders, dedupe_payments
from tiffin.operators.delays import LATE_MINUTES
from tiffin.sources.schemas import PAYMENTS, RAW_SCHEMAS


def file_stream(spark: SparkSession, source_dir: str, name: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``source_dir``, in arrival order."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query_df: DataFrame, checkpoint: str, on_batch, mode: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _snapshot_writer(out_path: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out_path)

    return write


def running_city_delays(
    orders: DataFrame, customers: DataFrame, checkpoint: str, out_path: str, late_minutes: int = LATE_MINUTES
) -> DataFrame:
    """Per-city delivery delay figures over a stream of raw order rows.

    ``customers`` is a static, cleaned table; each order row is joined to it on
    arrival (repeated customer ids count each match).
    """
    delivered = clean_orders(orders).where(is_delivered()).select("customer_id", delivery_minutes().alias("m"))
    joined = delivered.join(customers.select("customer_id", "city"), "customer_id")
    agg = joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("m").alias("s"),
        F.count("m").alias("k"),
        F.count_if(F.col("m") > late_minutes).alias("late"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "city",
            F.col("n").cast("bigint").alias("total_delivered_orders"),
            mean_half_up("s", "k", 2).alias("avg_delivery_time"),
            F.col("late").cast("bigint").alias("delayed_orders_count"),
            pct_half_up("late", "n", 2).alias("delay_percentage"),
        )

    _run(agg, checkpoint, _snapshot_writer(out_path, finish), "complete")
    return orders.sparkSession.read.parquet(out_path)


def running_cancellations_by_hour(orders: DataFrame, checkpoint: str, out_path: str) -> DataFrame:
    """Cancelled orders per hour of placement over a stream, every hour present (no top-k cut)."""
    agg = orders.where(is_cancelled()).groupBy(hour_of().alias("hour_of_day")).agg(F.count(F.lit(1)).alias("n"))

    def finish(df: DataFrame) -> DataFrame:
        return df.select(F.col("hour_of_day").cast("int"), F.col("n").cast("bigint").alias("total_cancellations"))

    _run(agg, checkpoint, _snapshot_writer(out_path, finish), "complete")
    return orders.sparkSession.read.parquet(out_path)


def running_monthly_revenue(orders: DataFrame, checkpoint: str, out_path: str) -> DataFrame:
    """Delivered orders and revenue per month of placement over a stream; late rows count in their month."""
    agg = clean_orders(orders).where(is_delivered()).groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("s")
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "month", F.col("n").cast("bigint").alias("delivered"), F.col("s").cast("decimal(22,2)").alias("revenue")
        )

    _run(agg, checkpoint, _snapshot_writer(out_path, finish), "complete")
    return orders.sparkSession.read.parquet(out_path)


def running_payment_dedupe(payments: DataFrame, checkpoint: str, log_path: str, out_path: str) -> DataFrame:
    """One payment per (order, amount) -- the lowest id -- over a stream of payment rows.

    Each micro-batch writes its reduced rows to ``<log_path>/batch=<id>``
    (rewritten whole if the batch is replayed).  The stored table at
    ``out_path`` is the reduction of the whole log.
    """
    spark = payments.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        dedupe_payments(batch, keep_first=True).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    _run(payments, checkpoint, write, "append")
    log = spark.read.schema(RAW_SCHEMAS[PAYMENTS]).parquet(log_path)
    dedupe_payments(log.select(*RAW_SCHEMAS[PAYMENTS].fieldNames()), keep_first=True).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)




# Independent SQL (DuckDB) over the raw tables, for tests: what each running
# result equals once the whole table has arrived.
STREAM_CANCELLATIONS_BY_HOUR_SQL = """SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day,
       CAST(COUNT(*) AS BIGINT) AS total_cancellations
FROM delivery_orders WHERE status = 'Cancelled' GROUP BY 1"""

STREAM_MONTHLY_REVENUE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT strftime(order_time, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS delivered,
       CAST(SUM(order_amount) AS DECIMAL(22,2)) AS revenue
FROM co WHERE status = 'Delivered' GROUP BY 1"""
