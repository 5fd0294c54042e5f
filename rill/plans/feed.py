"""Jobs over the raw click feed (``click_lines``): parse, quarantine, window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.time import epoch_millis
from rill.operators import parsing, windows
from rill.sources import tables


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw click lines as typed events (partition, offset, user, url, timestamp)."""
    return parsing.parse_click_lines(tables.click_lines(spark, data_dir))


# The parse rules in DuckDB: fields after dropping trailing empty ones, and the
# reason a line is rejected (null when it is valid).
CHECKED_LINES_SQL = """
fields AS (
  SELECT "partition", "offset", arrival, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM click_lines
), checked AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR try_cast(f[3] AS BIGINT) IS NULL
                THEN 'bad_number'
         END AS reason
  FROM fields
)"""

PARSE_CLICK_LINES_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT "partition", "offset", f[1] AS "user", f[2] AS url, CAST(f[3] AS BIGINT) AS "timestamp"
FROM checked WHERE reason IS NULL
"""


def land_click_lines(spark: SparkSession, data_dir: str, events_out: str, quarantine_out: str) -> tuple[int, int]:
    """Parses the raw feed and writes both outcomes as Parquet tables: typed
    events to ``events_out`` and rejected lines with their reason to
    ``quarantine_out`` (each write fails if its output exists). Every message
    lands in exactly one of them. Returns the two row counts."""
    raw = tables.click_lines(spark, data_dir)
    parsing.parse_click_lines(raw).write.mode("errorifexists").parquet(events_out)
    parsing.bad_click_lines(raw).write.mode("errorifexists").parquet(quarantine_out)
    return spark.read.parquet(events_out).count(), spark.read.parquet(quarantine_out).count()


def bad_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click lines that do not parse, with the reason."""
    return parsing.bad_click_lines(tables.click_lines(spark, data_dir))


BAD_CLICK_LINES_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT "partition", "offset", value, reason FROM checked WHERE reason IS NOT NULL
"""


def click_lines_window_pv(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 1_000,
                          delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Raw feed to page views per user in offset event-time windows.

    Arrival order is (arrival, partition, offset); the watermark and late
    dropping follow that order.
    """
    raw = tables.click_lines(spark, data_dir)
    events = parsing.parse_click_lines(raw, keep=["partition", "offset", "arrival"]).withColumn(
        "arrival_ms", epoch_millis(F.col("arrival")))
    return windows.tumbling_counts(
        events, "user", size_ms, offset_ms, delay_ms,
        order=("arrival", "partition", "offset"), block_col="arrival_ms", **sizing)


CLICK_LINES_WINDOW_PV_SQL = "WITH " + CHECKED_LINES_SQL + """,
events AS (
  SELECT "partition", "offset", arrival, f[1] AS "user", CAST(f[3] AS BIGINT) AS t
  FROM checked WHERE reason IS NULL
), classified AS (
  SELECT "user", t - (((t - 1000) % 10000) + 10000) % 10000 AS window_start,
         max(t) OVER (ORDER BY arrival, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001 AS wm_before
  FROM events
)
SELECT "user", window_start, window_start + 10000 AS window_end, count(*) AS pv
FROM classified WHERE NOT coalesce(window_start + 10000 - 1 <= wm_before, false)
GROUP BY ALL
"""
