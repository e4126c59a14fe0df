"""Incremental jobs that fold batches of order rows into stored tables.

A stored table is cut into buckets by a hash of its key. A batch rewrites only
the buckets that hold one of its keys, as ``<table>/v=<n>/bucket=<b>``, where
``n`` counts applied batches; the files of all other buckets stay as they are.
``<table>/applied/<id>`` then records the batch, its number and its buckets, and
the newest recorded version of each bucket makes up the current table. So:

* reapplying a batch id is skipped and leaves the table unchanged;
* a stop before the record leaves files that no record names, which the next
  run writes anew: a restart resumes with the first batch not yet recorded.
  Overwriting buckets in place could lose one that is being replaced.

Older versions of a bucket stay for readers that began before, until a retention
job removes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.operators.current import ORDER_COLUMNS, latest_state, merge_current
from tiffin.operators.features import (
    FEATURE_COLUMNS,
    REPORT_DATE,
    customer_listings,
    delivered_accumulators,
    feature_columns,
)
from tiffin.sources.schemas import ORDERS, RAW_SCHEMAS

#: Buckets of a new table. A bucket should hold some 100 MB: take thousands for very large tables.
BUCKETS = 16

#: Slices of a bucket that tasks may write on their own.
SLICES = 16


class BucketedTable:
    """A stored table of one row per ``key``, and the record of batches applied to it."""

    RECORD = "batch_id string, version int, buckets int, changed array<int>"

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType | str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.empty = spark.createDataFrame([], schema)
        self.versions: dict[int, int] = {}
        self.applied: set[str] = set()
        try:
            records = spark.read.schema(self.RECORD).parquet(f"{self.path}/applied/*").collect()
        except AnalysisException:
            records = []
        # A table keeps the number of buckets that it began with.
        self.buckets = records[0].buckets if records else buckets
        for r in sorted(records, key=lambda r: r.version):
            self.applied.add(r.batch_id)
            self.versions |= dict.fromkeys(r.changed, r.version)
        self.next = max((r.version for r in records), default=-1) + 1

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold a key of ``rows``."""
        return sorted(r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        held = self.versions if buckets is None else [b for b in buckets if b in self.versions]
        paths = [f"{self.path}/v={self.versions[b]}/bucket={b}" for b in held]
        return self.spark.read.schema(self.empty.schema).parquet(*paths) if paths else self.empty

    def deal(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket and slice, those of one slice in one task.

        By slices, since a task must sort what it writes, and the buckets of a large table grow with it.
        """
        place = {"bucket": self.bucket(), "slice": F.pmod(F.hash(self.key), F.lit(SLICES))}
        return rows.withColumns(place).repartition("bucket", "slice")

    def replace(self, batch_id: str, dealt: DataFrame, buckets: list[int]) -> None:
        """Store rows from ``deal`` as the whole content of ``buckets``, and record the batch as applied."""
        if buckets:
            dealt.drop("slice").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/v={self.next}")
        record = [(batch_id, self.next, self.buckets, buckets)]
        self.spark.createDataFrame(record, self.RECORD).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/applied/{batch_id}")
        self.applied.add(batch_id)
        self.versions |= dict.fromkeys(buckets, self.next)
        self.next += 1


def apply_order_batches(
    spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], table_path: str, buckets: int = BUCKETS
) -> DataFrame:
    """Merge batches of raw order rows into the current-orders table at ``table_path``.

    ``batches`` yields ``(batch_id, rows)``; ids already applied are skipped.
    Returns the current table: one latest-state row per order id.
    """
    table = BucketedTable(spark, table_path, "order_id", RAW_SCHEMAS[ORDERS], buckets)
    for batch_id, rows in batches:
        if batch_id not in table.applied:
            # Kept on disk until merged, since its buckets must be known before stored rows are read.
            rows = latest_state(rows.select(ORDER_COLUMNS)).persist(StorageLevel.DISK_ONLY)
            try:
                touched = table.touched(rows)
                table.replace(batch_id, merge_current(table.read(touched), rows, table.deal), touched)
            finally:
                rows.unpersist()
    return table.read()


_BEHAVIOUR = (
    "customer_id long, copies long, n long, s decimal(22,2), k long, last timestamp_ntz, total_orders long, "
    "total_spending decimal(22,2), avg_order_value decimal(22,2), last_order_days int, churn_flag int"
)


def _merged(stored: DataFrame, added: DataFrame, as_of: str) -> DataFrame:
    """Rows of one stored table with those to add (customer_id, copies, n, s, k, last) merged into them."""
    columns = ["customer_id", "copies", "n", "s", "k", "last"]
    summed = stored.select(columns).unionByName(added.select(columns)).groupBy("customer_id").agg(
        F.sum("copies").alias("copies"),
        F.sum("n").alias("n"),
        F.sum("s").cast("decimal(22,2)").alias("s"),
        F.sum("k").alias("k"),
        F.max("last").alias("last"),
    )
    return summed.select(*columns, *feature_columns(as_of)[1:])


def refresh_customer_behaviour(
    spark: SparkSession,
    customers: DataFrame,
    batches: Iterable[tuple[str, DataFrame]],
    table_path: str,
    as_of: str = REPORT_DATE,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Keep the per-customer feature table current as batches of cleaned order rows arrive.

    The stored table holds, per customer, the feature columns and the mergeable
    values behind them: delivered rows, amount sum, non-null amounts, latest order
    time, and how often ``customers`` lists the id. A batch rewrites only the buckets
    of its customers. Changes in ``customers`` are merged the same way, before the
    orders. Orders of unlisted customers are kept for when they are listed.
    """
    table = BucketedTable(spark, table_path, "customer_id", _BEHAVIOUR, buckets)
    nothing = {"n": F.lit(0).cast("long"), "s": F.lit(None).cast("decimal(22,2)"), "k": F.lit(0).cast("long"), "last": F.lit(None).cast("timestamp_ntz")}
    known = table.read().select("customer_id", F.col("copies").alias("stored_copies"))
    changed = (
        customer_listings(customers)
        .join(known, "customer_id", "full")
        .withColumn("copies", F.coalesce("copies", F.lit(0)) - F.coalesce("stored_copies", F.lit(0)))
        .where("copies <> 0 AND customer_id IS NOT NULL")
        .withColumns(nothing)
    )
    touched = table.touched(changed)
    if touched:
        table.replace(f"customers-{table.next}", table.deal(_merged(table.read(touched), changed, as_of)), touched)
    for batch_id, rows in batches:
        if batch_id not in table.applied:
            delta = delivered_accumulators(rows).withColumn("copies", F.lit(0).cast("long"))
            touched = table.touched(delta)
            table.replace(batch_id, table.deal(_merged(table.read(touched), delta, as_of)), touched)
    return table.read().where("copies > 0").select(FEATURE_COLUMNS)
