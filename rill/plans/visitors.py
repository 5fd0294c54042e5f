"""Jobs on what visitors do over several clicks: visits and ways through the site."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import reach, sessions
from rill.operators.neighbours import with_earlier
from rill.operators.prefix import ROWS_PER_BLOCK
from rill.session import fresh_dir, stored
from rill.sources import tables


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = sessions.GAP_MS,
                  accumulator: type = sessions.VisitSummary, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each user's visits, parted by half an hour without a click, with a summary of each.

    accumulator: anything with ``inputs`` (columns), ``create``, ``add``,
    ``merge``, ``result`` and ``result_type`` (a struct).
    """
    clicks = tables.clicks(spark, data_dir)
    found = sessions.summarise_sessions(
        clicks, accumulator.create, accumulator.add, accumulator.merge, accumulator.result, accumulator.inputs,
        accumulator.result_type, "user", gap_ms, rows_per_block)
    return found.select("user", "session_start", "summary.*")


USER_SESSIONS_SQL = """
WITH timed AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp", seq) AS before
  FROM click_events WHERE "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR "timestamp" - before > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY "user" ORDER BY "timestamp", seq ROWS UNBOUNDED PRECEDING) AS n
  FROM timed
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY "user", n ORDER BY "timestamp", seq) AS i,
            row_number() OVER (PARTITION BY "user", n ORDER BY "timestamp" DESC, seq DESC) AS j
  FROM numbered
)
SELECT "user", min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS pv,
       count(*) / (count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END))::DOUBLE AS avg_pv,
       max(url) FILTER (i = 1) AS entry_url, max(url) FILTER (j = 1) AS exit_url
FROM placed GROUP BY "user", n
"""


def trimmed_lower(user: Column) -> Column:
    """A user name without spaces around it, in lower case."""
    return F.lower(F.trim(user))


def is_complete(user: Column, url: Column, timestamp: Column) -> Column:
    return user.isNotNull() & url.isNotNull() & timestamp.isNotNull()


def deliveries_once(clicks: DataFrame, name: Callable[[Column], Column] = trimmed_lower,
                    keep: Callable[[Column, Column, Column], Column] = is_complete) -> DataFrame:
    """One row per click: its first delivery, and how often it was delivered.

    name: gives the user's name to use. keep: given user, url and timestamp, tells
    which rows count. Both take and return columns.
    """
    click = ["user", "url", "timestamp"]
    kept = clicks.withColumn("user", name(F.col("user"))).where(keep(*[F.col(c) for c in click]))
    first = F.min(F.struct("seq", "proc_time")).alias("first")
    return kept.groupBy(*click).agg(first, F.count(F.lit(1)).alias("deliveries")).select(
        "first.seq", *click, "first.proc_time", "deliveries")


def clean_clicks(spark: SparkSession, data_dir: str, name: Callable[[Column], Column] = trimmed_lower,
                 keep: Callable[[Column, Column, Column], Column] = is_complete) -> DataFrame:
    """A table of real clicks: names unified, incomplete rows dropped, redelivered clicks kept once."""
    return stored(deliveries_once(tables.clicks(spark, data_dir), name, keep), "clean-clicks")


_CLEAN_SQL = """
clean AS (
  SELECT min(seq) AS seq, u AS "user", url, "timestamp", arg_min(proc_time, seq) AS proc_time, count(*) AS deliveries
  FROM (SELECT *, lower(trim("user", ' ')) AS u FROM click_events)
  WHERE u IS NOT NULL AND url IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY u, url, "timestamp"
)"""

CLEAN_CLICKS_SQL = "WITH " + _CLEAN_SQL + " SELECT * FROM clean"


def page_flow(spark: SparkSession, data_dir: str, gap_ms: int = sessions.GAP_MS,
              rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """How often each page follows another within a visit; null stands for the outside of the site."""
    clicks = clean_clicks(spark, data_dir)
    seen = with_earlier(clicks, ["user"], ["timestamp", "seq"], ["url"], "before", rows_per_block=rows_per_block)
    follows = F.coalesce(F.col("timestamp") - F.col("before.timestamp") <= gap_ms, F.lit(False))
    step = lambda start, end: F.struct(start.alias("from_url"), end.alias("to_url"))
    outside, url, before = F.lit(None).cast("string"), F.col("url"), F.col("before.url")
    # A click that begins a visit is a step from outside, and ends the visit before it, if there was one.
    steps = F.when(follows, F.array(step(before, url))).when(
        F.col("before").isNull(), F.array(step(outside, url))).otherwise(
        F.array(step(outside, url), step(before, outside)))
    last = clicks.groupBy("user").agg(F.max(F.struct("timestamp", "seq", "url")).alias("last")).select(
        F.col("last.url").alias("from_url"), outside.alias("to_url"))
    counts = seen.select(F.inline(steps)).unionByName(last).groupBy("from_url", "to_url").agg(
        F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(F.col("from_url").alias("start")).agg(F.sum("n").alias("total"))
    return counts.join(totals, F.col("from_url").eqNullSafe(F.col("start"))).select(
        "from_url", "to_url", "n", (F.col("n") / F.col("total")).alias("share"))


PAGE_FLOW_SQL = "WITH " + _CLEAN_SQL + """, seen AS (
  SELECT *, lag("timestamp") OVER w AS t0, lag(url) OVER w AS u0, lead("timestamp") OVER w AS t1
  FROM clean WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", seq)
), steps AS (
  SELECT CASE WHEN "timestamp" - t0 <= 1800000 THEN u0 END AS from_url, url AS to_url FROM seen
  UNION ALL
  SELECT url, NULL FROM seen WHERE t1 IS NULL OR t1 - "timestamp" > 1800000
)
SELECT from_url, to_url, count(*) AS n, count(*) / (sum(count(*)) OVER (PARTITION BY from_url))::DOUBLE AS share
FROM steps GROUP BY from_url, to_url
"""


def page_reach(spark: SparkSession, data_dir: str, days: int = 7, work_dir: str | None = None) -> DataFrame:
    """How many people each page reached in the week up to each day, from stored daily summaries.

    A run adds the summaries of its clicks to those in ``work_dir``.
    """
    folder = f"{work_dir or fresh_dir(spark, 'page-reach')}/summaries"
    reach.daily_summaries(tables.clicks(spark, data_dir)).write.mode("append").parquet(folder)
    return reach.reach(spark.read.parquet(folder), days)


# The exact numbers, which the sketches approach.
EXACT_PAGE_REACH_SQL = """
WITH views AS (
  SELECT url, "user", CAST(epoch_ms("timestamp" - (("timestamp" % 86400000 + 86400000) % 86400000)) AS DATE) AS day
  FROM click_events WHERE "timestamp" IS NOT NULL
)
SELECT d.url, d.day, count(*) AS pv, count(DISTINCT v."user") + max(CASE WHEN v."user" IS NULL THEN 1 ELSE 0 END) AS n_users
FROM (SELECT DISTINCT url, day FROM views) d
JOIN views v ON v.url IS NOT DISTINCT FROM d.url AND v.day BETWEEN d.day - 6 AND d.day
GROUP BY d.url, d.day
"""
