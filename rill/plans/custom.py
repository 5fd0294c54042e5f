"""Jobs that run user-supplied Python functions over the clicks.

They show the fallback path for logic that has no column expression, and
each has a built-in twin that computes the same result faster: the
flat-map rewrite follows ``flatmap_rewrite_users``, the window function
equals ``window_report_text``, the reduce equals ``running_pv_per_user``
and the accumulator equals ``proctime_avg_pv_per_user``.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import udfs
from rill.operators.windows import REPORT_EVENTS_LABEL, REPORT_WATERMARK_LABEL, REPORT_WINDOW_LABEL, with_proc_window
from rill.plans import clicks as _clicks_sql
from rill.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ------------------------------------------------------ example user functions

def user_of(users: pd.Series) -> pd.Series:
    """Map: a click to its user."""
    return users


def is_user(name: str):
    """Predicate: the click belongs to ``name`` (exact comparison)."""

    def check(users: pd.Series) -> pd.Series:
        return users == name

    return check


def has_value(values: pd.Series) -> pd.Series:
    """Predicate: the value is known."""
    return values.notna()


def page_of(urls: pd.Series) -> pd.Series:
    """Map: a URL without its query."""
    return urls.str.split("?", n=1).str[0]


def rewrite(rename: str, drop: str, prefix: str = "Big"):
    """Flat-map: ``prefix + user`` for ``rename``, nothing for ``drop``, else the user."""

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        users = batch["user"]
        renamed = users == rename
        keep = renamed | (users != drop) | users.isna()
        out = users.where(~renamed, prefix + users.fillna(""))
        return batch.assign(user=out)[keep]

    return run


def _text(value) -> str:
    return "null" if value is None else str(value)


def report_window(key, start: int, end: int, watermark: int, rows: list[tuple]) -> list[tuple]:
    """Whole-window function: the one-line report of a fired window.

    ``rows`` are (seq, user, url, timestamp) tuples in seq order.
    """
    listed = ", ".join(f"Event{{user='{_text(u)}', url='{_text(r)}', timestamp={_text(t if t is None else int(t))}}}"
                       for _, u, r, t in rows)
    line = (f"{REPORT_WATERMARK_LABEL}{watermark}{REPORT_WINDOW_LABEL}TimeWindow{{start={start}, end={end}}}"
            f"{REPORT_EVENTS_LABEL}[{listed}]")
    return [(key, start, line)]


# ------------------------------------------------------------------- jobs

def custom_row_function(spark: SparkSession, data_dir: str, rename: str = "svc-probe",
                        drop: str = "guest") -> DataFrame:
    """User functions per record: clicks with a URL (a predicate) get their page (a map),
    users are renamed or dropped (a flat-map), and each output is routed by its user (a
    computed key). Returns (seq, user, page)."""
    clicks = tables.clicks(spark, data_dir).select("seq", "user", "url")
    visits = udfs.map_column(udfs.filter_rows(clicks, has_value, ["url"]), page_of, "string", ["url"], "page",
                             keep=["seq", "user"])
    rewritten = udfs.flat_map(visits, rewrite(rename, drop), "seq long, user string, page string")
    return udfs.key_by_function(rewritten, user_of, ["user"], order=["seq"]).select("seq", "user", "page")


def custom_window_function(spark: SparkSession, data_dir: str, size_ms: int = 10_000, offset_ms: int = 0,
                           delay_ms: int = 1_000) -> DataFrame:
    """A user whole-window function per URL and event-time window: the window
    report line, computed in Python. Returns (url, window_start, line)."""
    clicks = tables.clicks(spark, data_dir).select("seq", "user", "url", "timestamp")
    return udfs.window_function(clicks, "url", report_window, "url string, window_start long, line string",
                                size_ms, offset_ms, delay_ms)


def custom_reduce_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user fold (addition) per user in seq order: page views so far per user."""
    clicks = tables.clicks(spark, data_dir).select("seq", "user", F.lit(1).cast("long").alias("one"))
    return udfs.reduce_running(clicks, "user", "one", lambda a, b: a + b, "long", "pv")


def custom_avg_pv(spark: SparkSession, data_dir: str, key: str = "user", size_ms: int = 5_000) -> DataFrame:
    """A user accumulator per key and processing-time window: views divided by
    distinct users, kept as (set of users, count)."""
    def add(acc: tuple[set, int], user: str | None) -> tuple[set, int]:
        acc[0].add(user)
        return acc[0], acc[1] + 1

    windowed = with_proc_window(tables.clicks(spark, data_dir), size_ms)
    return udfs.accumulate(
        windowed, [key, "window_start", "window_end"], ["user"], create=lambda: (set(), 0), add=add,
        merge=lambda a, b: (a[0] | b[0], a[1] + b[1]), result=lambda acc: acc[1] / len(acc[0]), out="avg_pv")


CUSTOM_ROW_FUNCTION_SQL = """
SELECT seq, CASE WHEN "user" = 'svc-probe' THEN 'Bigsvc-probe' ELSE "user" END AS "user", split_part(url, '?', 1) AS page
FROM click_events
WHERE url IS NOT NULL AND "user" IS DISTINCT FROM 'guest'
"""

# The other user-function jobs equal their built-in twins.
CUSTOM_WINDOW_FUNCTION_SQL = _clicks_sql.WINDOW_REPORT_TEXT_SQL
CUSTOM_REDUCE_PV_SQL = _clicks_sql.RUNNING_PV_PER_USER_SQL
CUSTOM_AVG_PV_SQL = _clicks_sql.PROCTIME_AVG_PV_PER_USER_SQL
