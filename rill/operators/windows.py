"""Tumbling windows: event-time (with late dropping) and processing-time.

Window aggregates are ordinary ``groupBy`` aggregates on the window bounds,
so Spark combines them map-side before the shuffle; a hot key is split over
its many windows. Window bounds are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.clicks import format_event
from rill.functions.time import epoch_millis, window_start
from rill.operators.watermarks import classify_late, firing_watermarks

EVENT_FIELDS = ["seq", "user", "url", "timestamp"]


def distinct_count_with_null(c: Column) -> Column:
    """Number of distinct values, a null counting as one value."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def events_array(df: DataFrame) -> Column:
    """All rows of a group as (seq, user, url, timestamp) structs in ascending seq."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in EVENT_FIELDS])))


# ---------------------------------------------------------------- event time

def tumbling_counts(clicks: DataFrame, key: str = "user", size_ms: int = 10_000, offset_ms: int = 1_000,
                    delay_ms: int = 1_000, out: str = "pv", **kw) -> DataFrame:
    """Rows per key in tumbling event-time windows, late rows dropped.

    All windows fire at end of input, so every window with a kept row appears.
    """
    kept = classify_late(clicks, size_ms, offset_ms, delay_ms, **kw).where(~F.col("dropped"))
    return kept.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def late_rows(clicks: DataFrame, size_ms: int = 10_000, offset_ms: int = 0, delay_ms: int = 1_000,
              **kw) -> DataFrame:
    """The rows tumbling windows drop because their window has already fired."""
    classified = classify_late(clicks, size_ms, offset_ms, delay_ms, **kw)
    return classified.where(F.col("dropped")).select(
        *EVENT_FIELDS, "window_start", "window_end", F.col("wm_before").alias("watermark"))


def late_audit(clicks: DataFrame, size_ms: int = 10_000, offset_ms: int = 1_000, delay_ms: int = 1_000,
               **kw) -> DataFrame:
    """Per window over all keys: rows counted and rows dropped as late."""
    classified = classify_late(clicks, size_ms, offset_ms, delay_ms, **kw)
    return classified.groupBy("window_start", "window_end").agg(
        F.count(F.when(~F.col("dropped"), 1)).alias("kept"),
        F.count(F.when(F.col("dropped"), 1)).alias("dropped"),
    )


def window_report(clicks: DataFrame, key: str = "url", size_ms: int = 10_000, offset_ms: int = 0,
                  delay_ms: int = 1_000, **kw) -> DataFrame:
    """Per key and event-time window: the firing watermark, bounds, kept events
    in seq order and the number of distinct users among them."""
    classified = classify_late(clicks, size_ms, offset_ms, delay_ms, **kw)
    kept = classified.where(~F.col("dropped"))
    windows = kept.groupBy(key, "window_start", "window_end").agg(events_array(kept).alias("events"))
    fired = firing_watermarks(classified, windows.select("window_end"), size_ms, offset_ms)
    joined = windows.join(fired, "window_end")
    return joined.select(
        key, "window_start", "window_end", "watermark", "events",
        F.size(F.array_distinct(F.col("events.user"))).cast("long").alias("n_users"),
    )


def window_users(clicks: DataFrame, key: str = "url", size_ms: int = 10_000, offset_ms: int = 0,
                 delay_ms: int = 1_000, **kw) -> DataFrame:
    """Distinct users per key and event-time window, after late rows are dropped."""
    kept = classify_late(clicks, size_ms, offset_ms, delay_ms, **kw).where(~F.col("dropped"))
    return kept.groupBy(key, "window_start", "window_end").agg(
        distinct_count_with_null(F.col("user")).alias("n_users"))


# Fixed labels of the window report line, in the order they appear: before the
# watermark, before the window, before the event list.
REPORT_WATERMARK_LABEL = "当前水位线为："
REPORT_WINDOW_LABEL = "，窗口为："
REPORT_EVENTS_LABEL = "，用户数为："


REPORT_LABELS = (REPORT_WATERMARK_LABEL, REPORT_WINDOW_LABEL, REPORT_EVENTS_LABEL)


def report_lines(report: DataFrame, key: str = "url", labels: tuple[str, str, str] = REPORT_LABELS) -> DataFrame:
    """One text line per fired window, in the window job's print format:

    ``<watermark label>W<window label>TimeWindow{start=S, end=E}<events label>[L]``
    where L lists the window's events as ``Event{...}`` joined by ", ". The
    three labels can be replaced, for example by translated ones.
    """
    watermark_label, window_label, events_label = labels
    listed = F.array_join(
        F.transform(F.col("events"), lambda e: format_event(e["user"], e["url"], e["timestamp"])), ", ")
    line = F.concat(
        F.lit(watermark_label), F.col("watermark").cast("string"),
        F.lit(window_label), F.lit("TimeWindow{start="), F.col("window_start").cast("string"),
        F.lit(", end="), F.col("window_end").cast("string"), F.lit("}"),
        F.lit(events_label), F.lit("["), listed, F.lit("]"),
    )
    return report.select(key, "window_start", line.alias("line"))


# ----------------------------------------------------------- processing time

def with_proc_window(df: DataFrame, size_ms: int, clock: str = "proc_time") -> DataFrame:
    """Adds processing-time window bounds from a TIMESTAMP clock column."""
    p = epoch_millis(F.col(clock))
    start = window_start(p, size_ms, 0)
    return df.select("*", start.alias("window_start"), (start + F.lit(size_ms)).alias("window_end"))


def proctime_counts(clicks: DataFrame, key: str = "user", size_ms: int = 5_000, clock: str = "proc_time",
                    out: str = "pv") -> DataFrame:
    """Rows per key in tumbling processing-time windows; nothing is late."""
    return with_proc_window(clicks, size_ms, clock).groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias(out))


def proctime_avg_pv(clicks: DataFrame, key: str = "user", size_ms: int = 5_000,
                    clock: str = "proc_time") -> DataFrame:
    """Rows divided by distinct users, per key and processing-time window."""
    return with_proc_window(clicks, size_ms, clock).groupBy(key, "window_start", "window_end").agg(
        (F.count(F.lit(1)) / distinct_count_with_null(F.col("user"))).cast("double").alias("avg_pv"))


def proctime_report(clicks: DataFrame, key: str = "url", size_ms: int = 10_000,
                    clock: str = "proc_time") -> DataFrame:
    """Per key and processing-time window: bounds, all events in seq order, distinct users."""
    windowed = with_proc_window(clicks, size_ms, clock)
    grouped = windowed.groupBy(key, "window_start", "window_end").agg(events_array(windowed).alias("events"))
    return grouped.select(key, "window_start", "window_end", "events",
                          F.size(F.array_distinct(F.col("events.user"))).cast("long").alias("n_users"))
