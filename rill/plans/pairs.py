"""Jobs over the keyed numeric tuple stream (``pair_stream``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import running
from rill.sources import tables


def running_sum_per_key(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Running sum of the value per key, one row per pair in seq order."""
    return running.running_sum(tables.pair_stream(spark, data_dir), **sizing)


RUNNING_SUM_PER_KEY_SQL = """
SELECT seq, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM pair_stream
"""


def running_min_per_key(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Running minimum of the value per key, one row per pair in seq order."""
    return running.running_min(tables.pair_stream(spark, data_dir), **sizing)


RUNNING_MIN_PER_KEY_SQL = """
SELECT seq, key, min(value) OVER (PARTITION BY key ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS low
FROM pair_stream
"""


def running_total(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Running sum of all values, whatever the key, after every pair."""
    return running.running_total(tables.pair_stream(spark, data_dir), **sizing)


RUNNING_TOTAL_SQL = """
SELECT seq, CAST(sum(value) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS total
FROM pair_stream
"""


def count_window_sum(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Sum of a key's last 3 values, at every second pair of the key."""
    return running.count_window_sum(tables.pair_stream(spark, data_dir), **sizing)


COUNT_WINDOW_SUM_SQL = """
SELECT key, seq, n, CAST(total AS BIGINT) AS total
FROM (SELECT key, seq, row_number() OVER (PARTITION BY key ORDER BY seq, value NULLS FIRST) AS n,
             sum(value) OVER (PARTITION BY key ORDER BY seq, value NULLS FIRST
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS total
      FROM pair_stream)
WHERE n % 2 = 0
"""


def running_sum_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sum per key (the last running sum per key)."""
    return running.latest_aggregate(tables.pair_stream(spark, data_dir), "key", F.col("value"), "sum", "total")


RUNNING_SUM_LATEST_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS total FROM pair_stream GROUP BY key"


def running_min_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current minimum per key."""
    return running.latest_aggregate(tables.pair_stream(spark, data_dir), "key", F.col("value"), "min", "low")


RUNNING_MIN_LATEST_SQL = "SELECT key, min(value) AS low FROM pair_stream GROUP BY key"


def running_total_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total of all values, as one row."""
    return running.latest_aggregate(tables.pair_stream(spark, data_dir), None, F.col("value"), "sum", "total")


RUNNING_TOTAL_LATEST_SQL = "SELECT CAST(sum(value) AS BIGINT) AS total FROM pair_stream"
