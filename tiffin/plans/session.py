"""Session settings for running the jobs over large tables.

``session`` builds (or joins) a Spark session with adaptive execution on, so
shuffles start wide and are merged to the advisory size once map output sizes
are known, skewed join partitions are split, and a join side is broadcast only
when its measured size is under the threshold.  A setting given on the
command line (``spark-submit --conf``) or in ``spark-defaults.conf`` wins.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

LARGE_INPUT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def session(app_name: str = "tiffin") -> SparkSession:
    """A session with ``LARGE_INPUT_CONF`` for every setting not already given."""
    given = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in LARGE_INPUT_CONF.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
