"""Streaming jobs over a folder of tables: the folder's order or payment file
is read as a stream, and the running result is stored and returned.

Checkpoints and outputs live in the store folder of the input
(``scoped_store``), so a second run over the same input resumes instead of
counting again. Files added since are read as further arrivals. When a file
already read has been replaced or removed, the stream starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.cleaning import clean_customers
from tiffin.plans.inputs import typed_tables
from tiffin.sources.arrivals import arrivals
from tiffin.sources.schemas import ORDERS, PAYMENTS
from tiffin.sources.tables import scoped_store
from tiffin.streaming import alerts, running


def _paths(spark: SparkSession, folder: str, name: str, table: str = ORDERS) -> tuple[str, str]:
    store = f"{scoped_store(spark, folder)}/streams/{name}"
    root = f"{store}/{arrivals(spark, folder, table, f'{store}/files').generation}"
    return f"{root}/_checkpoint", f"{root}/result"


def _table(folder: str, name: str) -> str:
    """A path that the stream reader takes for a table of one file as well as for a folder of part files."""
    return f"{folder}/{name}{{.parquet}}"


def stream_city_delays(spark: SparkSession, folder: str) -> DataFrame:
    ckpt, out = _paths(spark, folder, "city_delays")
    orders = running.file_stream(spark, _table(folder, ORDERS), ORDERS)
    customers = clean_customers(typed_tables(spark, folder).customers)
    return running.running_city_delays(orders, customers, ckpt, out)


def stream_cancellations_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    ckpt, out = _paths(spark, folder, "cancellations_by_hour")
    orders = running.file_stream(spark, _table(folder, ORDERS), ORDERS)
    return running.running_cancellations_by_hour(orders, ckpt, out)


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    ckpt, out = _paths(spark, folder, "monthly_revenue")
    orders = running.file_stream(spark, _table(folder, ORDERS), ORDERS)
    return running.running_monthly_revenue(orders, ckpt, out)


def stream_dedupe_payments(spark: SparkSession, folder: str) -> DataFrame:
    ckpt, out = _paths(spark, folder, "dedupe_payments", PAYMENTS)
    payments = running.file_stream(spark, _table(folder, PAYMENTS), PAYMENTS)
    return running.running_payment_dedupe(payments, ckpt, out.rsplit("/", 1)[0] + "/log", out)


def late_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    _, out = _paths(spark, folder, "late_order_alerts")
    return alerts.late_order_alerts(running.file_stream(spark, _table(folder, ORDERS), ORDERS), out)
