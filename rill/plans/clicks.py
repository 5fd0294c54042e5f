"""Jobs over the parsed click stream (``click_events``).

Each job is a function of ``(spark, data_dir)`` returning a DataFrame, with
its parameters as keyword arguments. Where a job's result can be stated in
plain SQL, the statement sits next to it as ``<NAME>_SQL``; it is written for
DuckDB over the same tables registered as views under their table names, and
the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import running, transforms, windows
from rill.operators.watermarks import watermark_trace
from rill.sources import tables

HOT_USER = "svc-probe"


# ------------------------------------------------------------------ per-record

def map_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as its user name (seq, user); repeats and nulls kept."""
    return transforms.map_user(tables.clicks(spark, data_dir))


MAP_USER_SQL = 'SELECT seq, "user" FROM click_events'


def prefixed_urls(spark: SparkSession, data_dir: str, prefix: str = "http://") -> DataFrame:
    """Every click URL with a fixed scheme prefix in front (seq, url)."""
    return transforms.prefix_urls(tables.clicks(spark, data_dir), prefix)


PREFIXED_URLS_SQL = "SELECT seq, 'http://' || url AS url FROM click_events"


def filter_user(spark: SparkSession, data_dir: str, user: str = HOT_USER) -> DataFrame:
    """The clicks of one user, compared exactly, all columns unchanged."""
    return transforms.filter_user(tables.clicks(spark, data_dir), user)


FILTER_USER_SQL = """
SELECT seq, "user", url, "timestamp", proc_time FROM click_events WHERE "user" = 'svc-probe'
"""


def flatmap_rewrite_users(spark: SparkSession, data_dir: str, rename: str = HOT_USER,
                          drop: str = "guest") -> DataFrame:
    """Rename one user ('Big' + name), drop another user's clicks, pass the rest."""
    return transforms.rewrite_users(tables.clicks(spark, data_dir), rename, drop)


FLATMAP_REWRITE_USERS_SQL = """
SELECT seq, CASE WHEN "user" = 'svc-probe' THEN 'Big' || "user" ELSE "user" END AS "user"
FROM click_events
WHERE NOT coalesce("user" = 'guest' AND "user" <> 'svc-probe', false)
"""


def key_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks routed so that each user's rows are brought together, in seq order.

    Rows are range-partitioned by (user, seq): a user's rows are one contiguous
    run, and the hot user spans neighbouring partitions rather than one task.
    """
    return transforms.key_by(tables.clicks(spark, data_dir), "user", order=["seq"])


KEY_BY_USER_SQL = 'SELECT seq, "user", url, "timestamp", proc_time FROM click_events'


# ------------------------------------------------------------------- running

def running_pv_per_user(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Page views so far per user, one row per click in seq order."""
    counted = running.running_count(tables.clicks(spark, data_dir), "user", "pv", **sizing)
    return counted.select("seq", "user", "pv")


RUNNING_PV_PER_USER_SQL = """
SELECT seq, "user", row_number() OVER (PARTITION BY "user" ORDER BY seq) AS pv FROM click_events
"""


def running_top_user(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """The most active user so far and their page views, after every click."""
    return running.running_leader(tables.clicks(spark, data_dir), "user", **sizing)


RUNNING_TOP_USER_SQL = """
WITH counted AS (
  SELECT seq, "user", row_number() OVER (PARTITION BY "user" ORDER BY seq) AS pv FROM click_events
), led AS (
  SELECT seq, max({'pv': pv, 'seq': seq}) OVER (ORDER BY seq, pv ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS best
  FROM counted
), owners AS (SELECT DISTINCT seq, "user" FROM click_events)
SELECT led.seq, owners."user", led.best.pv AS pv
FROM led JOIN owners ON owners.seq = led.best.seq
"""


def count_window_pv(spark: SparkSession, data_dir: str, size: int = 3, slide: int = 2, **sizing) -> DataFrame:
    """Per user, at every ``slide``-th click, the views among the last ``size`` clicks."""
    return running.count_window(tables.clicks(spark, data_dir), "user", size, slide, **sizing)


COUNT_WINDOW_PV_SQL = """
SELECT "user", seq, n, least(n, 3) AS pv
FROM (SELECT "user", seq, row_number() OVER (PARTITION BY "user" ORDER BY seq) AS n FROM click_events)
WHERE n % 2 = 0
"""


def running_pv_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current page views per user (the last running value per user)."""
    return running.latest_aggregate(tables.clicks(spark, data_dir), "user", F.lit(1), "count", "pv")


RUNNING_PV_LATEST_SQL = 'SELECT "user", count(*) AS pv FROM click_events GROUP BY "user"'


def top_user_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current most active user and their page views."""
    return running.latest_leader(tables.clicks(spark, data_dir), "user")


TOP_USER_LATEST_SQL = """
SELECT "user", pv FROM (
  SELECT "user", count(*) AS pv, max(seq) AS last_seq FROM click_events GROUP BY "user"
) ORDER BY pv DESC, last_seq DESC LIMIT 1
"""


# ---------------------------------------------------------------- watermarks

def watermark_bounded_trace(spark: SparkSession, data_dir: str, delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Watermark after every click with ``delay_ms`` of allowed disorder."""
    traced = watermark_trace(tables.clicks(spark, data_dir), delay_ms, **sizing)
    return traced.select("seq", F.col("wm_after").alias("watermark"))


WATERMARK_BOUNDED_TRACE_SQL = """
SELECT seq, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1001
       AS watermark
FROM click_events WHERE "timestamp" IS NOT NULL
"""


def watermark_monotonic_trace(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Watermark after every click for ordered input (no allowed disorder)."""
    return watermark_bounded_trace(spark, data_dir, delay_ms=0, **sizing)


WATERMARK_MONOTONIC_TRACE_SQL = """
SELECT seq, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
       AS watermark
FROM click_events WHERE "timestamp" IS NOT NULL
"""


def rows_behind_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Clicks whose event time is at or behind the watermark just before them."""
    traced = watermark_trace(tables.clicks(spark, data_dir), delay_ms, **sizing)
    return traced.where(F.col("timestamp") <= F.col("wm_before")).select(
        "seq", "user", "url", "timestamp", F.col("wm_before").alias("watermark"))


ROWS_BEHIND_WATERMARK_SQL = """
SELECT seq, "user", url, "timestamp", watermark FROM (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001
            AS watermark
  FROM click_events WHERE "timestamp" IS NOT NULL
) WHERE "timestamp" <= watermark
"""

# Shared SQL fragment: every timed click with its window (size and offset are
# filled in) and the watermark before it, for a delay of 1000 ms.
_CLASSIFIED_SQL = """
classified AS (
  SELECT *, window_start + {size} AS window_end,
         coalesce(window_start + {size} - 1 <= wm_before, false) AS dropped
  FROM (
    SELECT seq, "user", url, "timestamp",
           "timestamp" - ((("timestamp" - {offset}) % {size}) + {size}) % {size} AS window_start,
           max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001
             AS wm_before,
           max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1001
             AS wm_after
    FROM click_events WHERE "timestamp" IS NOT NULL
  )
)"""


def late_rows_dropped(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 0,
                      delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Clicks dropped because their tumbling window had already fired."""
    return windows.late_rows(tables.clicks(spark, data_dir), size_ms, offset_ms, delay_ms, **sizing)


LATE_ROWS_DROPPED_SQL = "WITH " + _CLASSIFIED_SQL.format(size=10000, offset=0) + """
SELECT seq, "user", url, "timestamp", window_start, window_end, wm_before AS watermark
FROM classified WHERE dropped
"""


def tumbling_pv_per_user(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 1_000,
                         delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Page views per user in offset tumbling event-time windows, late rows dropped."""
    return windows.tumbling_counts(tables.clicks(spark, data_dir), "user", size_ms, offset_ms, delay_ms,
                                   **sizing)


TUMBLING_PV_PER_USER_SQL = "WITH " + _CLASSIFIED_SQL.format(size=10000, offset=1000) + """
SELECT "user", window_start, window_end, count(*) AS pv
FROM classified WHERE NOT dropped GROUP BY "user", window_start, window_end
"""


def late_data_audit(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 1_000,
                    delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Per tumbling window: clicks counted and clicks dropped as late."""
    return windows.late_audit(tables.clicks(spark, data_dir), size_ms, offset_ms, delay_ms, **sizing)


LATE_DATA_AUDIT_SQL = "WITH " + _CLASSIFIED_SQL.format(size=10000, offset=1000) + """
SELECT window_start, window_end, count(*) FILTER (WHERE NOT dropped) AS kept,
       count(*) FILTER (WHERE dropped) AS dropped
FROM classified GROUP BY window_start, window_end
"""


def window_distinct_users(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 0,
                          delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Distinct users per URL and event-time window, late rows dropped."""
    return windows.window_users(tables.clicks(spark, data_dir), "url", size_ms, offset_ms, delay_ms, **sizing)


WINDOW_DISTINCT_USERS_SQL = "WITH " + _CLASSIFIED_SQL.format(size=10000, offset=0) + """
SELECT url, window_start, window_end,
       count(DISTINCT "user") + max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END) AS n_users
FROM classified WHERE NOT dropped GROUP BY url, window_start, window_end
"""


def url_window_report(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 0,
                      delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Per URL and event-time window: firing watermark, bounds, events, distinct users."""
    return windows.window_report(tables.clicks(spark, data_dir), "url", size_ms, offset_ms, delay_ms, **sizing)


URL_WINDOW_REPORT_SQL = "WITH " + _CLASSIFIED_SQL.format(size=10000, offset=0) + """,
grouped AS (
  SELECT url, window_start, window_end,
         list({'seq': seq, 'user': "user", 'url': url, 'timestamp': "timestamp"} ORDER BY seq) AS events,
         count(DISTINCT "user") + max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END) AS n_users
  FROM classified WHERE NOT dropped GROUP BY url, window_start, window_end
)
SELECT g.url, g.window_start, g.window_end,
       coalesce((SELECT min(c.wm_after) FROM classified c WHERE c.wm_after >= g.window_end - 1),
                9223372036854775807) AS watermark,
       g.events, g.n_users
FROM grouped g
"""


def window_report_text(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 0,
                       delay_ms: int = 1_000, **sizing) -> DataFrame:
    """Each fired URL window as the one-line text report of the window job."""
    return windows.report_lines(url_window_report(spark, data_dir, size_ms, offset_ms, delay_ms, **sizing))


WINDOW_REPORT_TEXT_SQL = "WITH " + _CLASSIFIED_SQL.format(size=10000, offset=0) + """,
grouped AS (
  SELECT url, window_start, window_end,
         string_agg('Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null')
                    || ''', timestamp=' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || '}', ', '
                    ORDER BY seq) AS listed
  FROM classified WHERE NOT dropped GROUP BY url, window_start, window_end
)
SELECT g.url, g.window_start,
       '当前水位线为：' || coalesce((SELECT min(c.wm_after) FROM classified c WHERE c.wm_after >= g.window_end - 1),
                          9223372036854775807)
       || '，窗口为：TimeWindow{start=' || g.window_start || ', end=' || g.window_end || '}，用户数为：['
       || g.listed || ']' AS line
FROM grouped g
"""


# ----------------------------------------------------------- processing time

_PROC_SQL = "(epoch_us(proc_time) // 1000)"


def proctime_pv_per_user(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Page views per user in tumbling processing-time windows."""
    return windows.proctime_counts(tables.clicks(spark, data_dir), "user", size_ms)


PROCTIME_PV_PER_USER_SQL = f"""
SELECT "user", {_PROC_SQL} - {_PROC_SQL} % 5000 AS window_start, {_PROC_SQL} - {_PROC_SQL} % 5000 + 5000 AS window_end,
       count(*) AS pv
FROM click_events GROUP BY ALL
"""


def proctime_avg_pv_per_user(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Page views divided by distinct users, per user and processing-time window."""
    return windows.proctime_avg_pv(tables.clicks(spark, data_dir), "user", size_ms)


PROCTIME_AVG_PV_PER_USER_SQL = f"""
SELECT "user", {_PROC_SQL} - {_PROC_SQL} % 5000 AS window_start, {_PROC_SQL} - {_PROC_SQL} % 5000 + 5000 AS window_end,
       CAST(count(*) AS DOUBLE) / (count(DISTINCT "user") + max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END))
         AS avg_pv
FROM click_events GROUP BY ALL
"""


def proctime_avg_pv_per_url(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Page views per distinct visitor, per URL and processing-time window."""
    return windows.proctime_avg_pv(tables.clicks(spark, data_dir), "url", size_ms)


PROCTIME_AVG_PV_PER_URL_SQL = f"""
SELECT url, {_PROC_SQL} - {_PROC_SQL} % 5000 AS window_start, {_PROC_SQL} - {_PROC_SQL} % 5000 + 5000 AS window_end,
       CAST(count(*) AS DOUBLE) / (count(DISTINCT "user") + max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END))
         AS avg_pv
FROM click_events GROUP BY ALL
"""


def proctime_url_report(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Per URL and processing-time window: bounds, all events in seq order, distinct users."""
    return windows.proctime_report(tables.clicks(spark, data_dir), "url", size_ms)


PROCTIME_URL_REPORT_SQL = f"""
SELECT url, {_PROC_SQL} - {_PROC_SQL} % 10000 AS window_start,
       {_PROC_SQL} - {_PROC_SQL} % 10000 + 10000 AS window_end,
       list({{'seq': seq, 'user': "user", 'url': url, 'timestamp': "timestamp"}} ORDER BY seq) AS events,
       count(DISTINCT "user") + max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END) AS n_users
FROM click_events GROUP BY ALL
"""
