"""Food-delivery marketplace analytics on Spark.

The package loads raw marketplace extracts (orders, customers, restaurants,
couriers, payments, ratings and an imported customer snapshot), audits their
keys and values, cleans them, builds per-customer recency/frequency/spend
features and produces delivery, cancellation, revenue, retention, courier,
cuisine, feedback and time-of-day reports.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so the same code
runs on a laptop or a cluster.

Sub-packages:

* ``tiffin.sources``   -- declared schemas, readers, writers and the table store
* ``tiffin.functions`` -- shared column expressions (minutes, exact rounding)
* ``tiffin.operators`` -- audits, cleaning rules, features and reports
* ``tiffin.plans``     -- jobs that read tables from a folder and run operators
* ``tiffin.streaming`` -- Structured Streaming versions of running reports
"""

__version__ = "0.1.0"
