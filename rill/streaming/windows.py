"""Event-time tumbling windows on a stream with exact per-row late dropping.

Spark's built-in watermark advances between micro-batches, so inside one
batch it keeps rows that the per-row rule ("dropped when window_end - 1 <=
the watermark before the row") drops. ``WindowedStream`` applies the
per-row rule exactly and still emits each window once, when it closes:

* the carried state is the greatest event time so far (one value) and the
  open windows (one row per key and window, or its buffered events);
* each micro-batch is classified with the same prefix scan as the batch
  replay, seeded with the carried maximum;
* kept rows are aggregated together with the open windows, and the windows
  whose ``end - 1`` is at or below the new watermark are emitted;
* output and state are written under the batch id with overwrite, so a
  batch that Spark replays after a failure replaces its own attempt.

Open windows are those within ``size + delay`` of the newest event time, so
the state stays small however long the stream runs.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.time import bounded_watermark, window_end, window_start
from rill.operators.prefix import Measure, order_blocks, prefix_aggregate
from rill.operators.windows import EVENT_FIELDS
from rill.streaming.order import check_order


class WindowedStream:
    """A ``foreachBatch`` function computing tumbling event-time windows per key.

    With ``collect_events`` the windows carry their kept events (for window
    reports); otherwise they carry the kept row count ``pv``.
    """

    def __init__(self, work_dir: str, key: str = "user", size_ms: int = 10_000, offset_ms: int = 1_000,
                 delay_ms: int = 1_000, collect_events: bool = False, time_col: str = "timestamp",
                 order: tuple[str, ...] = ("seq",), block_col: str = "seq"):
        self.order = order
        self.block_col = block_col
        self.work_dir = work_dir
        self.key = key
        self.size_ms = size_ms
        self.offset_ms = offset_ms
        self.delay_ms = delay_ms
        self.collect_events = collect_events
        self.time_col = time_col

    @property
    def output_path(self) -> str:
        return f"{self.work_dir}/windows"

    def _state(self, batch_id: int) -> str:
        return f"{self.work_dir}/state/v={batch_id}"

    def _needed(self, batch: DataFrame) -> DataFrame:
        """The columns that the windows or the order of their rows need."""
        events = EVENT_FIELDS if self.collect_events else []
        return batch.select(*[c for c in batch.columns
                              if c in {*self.order, self.block_col, self.time_col, self.key, *events}])

    def _windows(self, rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """The windows of ``rows``, with what ``earlier`` micro-batches left in them."""
        window = [self.key, "window_start", "window_end"]
        if self.collect_events:
            parts = rows.select(*window, F.struct(*EVENT_FIELDS).alias("event"))
            if earlier is not None:
                parts = parts.unionByName(earlier.select(*window, F.explode("events").alias("event")))
            return parts.groupBy(*window).agg(F.array_sort(F.collect_list("event")).alias("events"))
        parts = rows.select(*window, F.lit(1).cast("long").alias("pv"))
        if earlier is not None:
            parts = parts.unionByName(earlier)
        return parts.groupBy(*window).agg(F.sum("pv").alias("pv"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry = None
        open_windows = None
        if batch_id > 0:
            prev = self._state(batch_id - 1)
            carry = spark.read.parquet(f"{prev}/meta").first()["max_time"]
            open_windows = spark.read.parquet(f"{prev}/open")

        t = F.col(self.time_col)
        end = window_end(t, self.size_ms, self.offset_ms)
        bounds = [window_start(t, self.size_ms, self.offset_ms).alias("window_start"), end.alias("window_end")]
        rows = self._needed(batch.where(t.isNotNull())).persist()
        try:
            check_order(rows, list(self.order), self.work_dir, batch_id)
            batch_max = rows.agg(F.max(self.time_col)).first()[0]
            maxima = [m for m in (carry, batch_max) if m is not None]
            new_max = max(maxima) if maxima else None
            watermark = F.lit(None if new_max is None else new_max - self.delay_ms - 1).cast("long")
            is_closed = F.coalesce(F.col("window_end") - F.lit(1) <= watermark, F.lit(False))

            blocks = order_blocks(rows, self.block_col).number()
            scanned = prefix_aggregate(rows, [], [F.col(c) for c in self.order], [blocks],
                                       [Measure("__before", "max", t, exclusive=True)], bounded_blocks=True)
            seen_before = F.greatest(F.col("__before"), F.lit(carry).cast("long"))
            late = F.coalesce(end - F.lit(1) <= bounded_watermark(seen_before, self.delay_ms), F.lit(False))
            closed = self._windows(scanned.where(~late).select("*", *bounds), open_windows).where(is_closed)
            if self.collect_events:
                closed = closed.select(
                    self.key, "window_start", "window_end", watermark.alias("watermark"), "events",
                    F.size(F.array_distinct(F.col("events.user"))).cast("long").alias("n_users"))
            closed.write.mode("overwrite").parquet(f"{self.output_path}/batch_id={batch_id}")
            # No row of a window that is still open can have been late, so these need no scan.
            still_open = self._windows(rows.select("*", *bounds), open_windows).where(~is_closed)
            still_open.write.mode("overwrite").parquet(f"{self._state(batch_id)}/open")
            spark.createDataFrame([(new_max,)], "max_time long").write.mode("overwrite").parquet(
                f"{self._state(batch_id)}/meta")
        finally:
            rows.unpersist()


def builtin_windowed_counts(stream: DataFrame, key: str = "user", size_ms: int = 10_000, offset_ms: int = 1_000,
                            delay_ms: int = 1_000, time_col: str = "timestamp") -> DataFrame:
    """The same counts with Spark's built-in watermark (append mode).

    Windows close at the same watermark, but late rows are only dropped once
    the watermark of an earlier micro-batch has passed them, so a batch can
    count rows that the per-row rule drops. Its progress reports how many
    rows it dropped (``numRowsDroppedByWatermark``).
    """
    timed = stream.where(F.col(time_col).isNotNull()).withColumn("event_time", F.timestamp_millis(F.col(time_col)))
    windowed = timed.withWatermark("event_time", f"{delay_ms} milliseconds").groupBy(
        F.window("event_time", f"{size_ms} milliseconds", f"{size_ms} milliseconds",
                 f"{offset_ms} milliseconds").alias("w"), F.col(key))
    counted = windowed.agg(F.count(F.lit(1)).alias("pv"))
    return counted.select(key, F.unix_millis(F.col("w.start")).alias("window_start"),
                          F.unix_millis(F.col("w.end")).alias("window_end"), "pv")


def clock_windowed_counts(stream: DataFrame, key: str = "user", size_ms: int = 5_000,
                          clock_skew: str = "10 minutes") -> DataFrame:
    """Rows per key in tumbling windows of the wall clock at which each row is processed.

    The clock is read on the executor, once for each Arrow batch. Spark forgets a
    window once the clock has passed it by ``clock_skew``, by which the executors'
    clocks may differ.
    """
    @F.pandas_udf("long")
    def now_ms(rows: pd.Series) -> pd.Series:
        return pd.Series(time.time_ns() // 1_000_000, index=rows.index)

    processed = F.timestamp_millis(now_ms.asNondeterministic()(F.col(key)))
    window = F.window("processed_at", f"{size_ms} milliseconds")
    counts = stream.select(key, processed.alias("processed_at")).withWatermark("processed_at", clock_skew).groupBy(
        window.alias("w"), key).agg(F.count(F.lit(1)).alias("pv"))
    return counts.select(key, F.unix_millis("w.start").alias("window_start"),
                         F.unix_millis("w.end").alias("window_end"), "pv")


class FeedWindows:
    """A ``foreachBatch`` function from raw click lines to windowed page views.

    Each micro-batch is parsed; lines that do not parse are landed in
    ``<work_dir>/quarantine/batch_id=N`` with their reason, and the events go
    through a ``WindowedStream`` in arrival order (arrival, partition, offset).
    """

    def __init__(self, work_dir: str, size_ms: int = 10_000, offset_ms: int = 1_000, delay_ms: int = 1_000):
        self.work_dir = work_dir
        self.windows = WindowedStream(work_dir, "user", size_ms, offset_ms, delay_ms,
                                      order=("arrival", "partition", "offset"), block_col="arrival_ms")

    @property
    def output_path(self) -> str:
        return self.windows.output_path

    @property
    def quarantine_path(self) -> str:
        return f"{self.work_dir}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from rill.operators import parsing

        checked = parsing.checked_click_lines(batch).persist()
        try:
            checked.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason").write.mode(
                "overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            events = checked.where(F.col("reason").isNull()).select(
                "partition", "offset", "arrival", F.unix_millis(F.col("arrival")).alias("arrival_ms"),
                "user", "url", "timestamp")
            self.windows(events, batch_id)
        finally:
            checked.unpersist()
