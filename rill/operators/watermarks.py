"""Event-time watermarks, late rows and window firing, replayed over a table.

The rules, in epoch milliseconds, for rows taken in ``seq`` order across all
keys (rows without an event time are skipped and move nothing):

* the watermark after a row is ``max(t so far) - delay - 1``;
* a row's tumbling window is ``[t - pmod(t - offset, size), + size)``;
* a row is dropped as late when ``window_end - 1 <= watermark before it``; a
  row behind the watermark whose window is still open is kept;
* a window fires at the first row after which the watermark is at least
  ``window_end - 1``; windows still open at end of input fire then.

The watermark is a running maximum over the whole stream. It is computed
with the block-decomposed prefix scan, so no step puts all rows in one task.
Firing watermarks are found without a range join: for every watermark value
the newest boundary it closes is an aligned end; the lowest watermark per
closed boundary, then a suffix minimum over boundaries, gives each window's
firing watermark, which is joined back on ``window_end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.time import (END_OF_INPUT_WATERMARK, bounded_watermark, last_end_reached, window_end,
                                 window_start)
from rill.operators.prefix import MAX_BLOCKS, ROWS_PER_BLOCK, Measure, order_blocks, prefix_aggregate


def watermark_trace(events: DataFrame, delay_ms: int, time_col: str = "timestamp",
                    order: tuple[str, ...] = ("seq",), block_col: str = "seq",
                    rows_per_block: int = ROWS_PER_BLOCK, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Adds ``wm_before`` and ``wm_after``, the watermark before and after each row.

    Rows are taken in ``order`` (arrival order); ``block_col`` is a numeric
    column that is non-decreasing in that order and cuts it into blocks.
    Rows with a null event time are removed. ``wm_before`` is null for the
    first row (no watermark yet).
    """
    timed = events.where(F.col(time_col).isNotNull())
    blocks = order_blocks(timed, block_col, rows_per_block, max_blocks).number()
    t = F.col(time_col)
    # One exclusive running maximum serves both watermarks (the one after a
    # row is greatest(before, t)), so every consumer shares the same scan.
    scanned = prefix_aggregate(timed, [], [F.col(c) for c in order], [blocks],
                               [Measure("__max_before", "max", t, exclusive=True)], bounded_blocks=True)
    return scanned.select(
        *events.columns,
        bounded_watermark(F.col("__max_before"), delay_ms).alias("wm_before"),
        bounded_watermark(F.greatest(F.col("__max_before"), t), delay_ms).alias("wm_after"),
    )


def classify_late(events: DataFrame, size_ms: int, offset_ms: int, delay_ms: int,
                  time_col: str = "timestamp", **kw) -> DataFrame:
    """Watermarks plus each row's tumbling window and whether it is dropped as late."""
    traced = watermark_trace(events, delay_ms, time_col, **kw)
    t = F.col(time_col)
    end = window_end(t, size_ms, offset_ms)
    return traced.select(
        "*",
        window_start(t, size_ms, offset_ms).alias("window_start"),
        end.alias("window_end"),
        F.coalesce(end - F.lit(1) <= F.col("wm_before"), F.lit(False)).alias("dropped"),
    )


def firing_watermarks(classified: DataFrame, window_ends: DataFrame, size_ms: int, offset_ms: int,
                      boundaries_per_block: int = 4096, **_sizing) -> DataFrame:
    """For each distinct ``window_end`` in ``window_ends``, the watermark at which
    that window fired: the lowest watermark that is at least ``window_end - 1``,
    or the end-of-input watermark if none is.

    ``classified`` supplies ``wm_after`` for every timed row. Both inputs are
    reduced to one row per boundary before the suffix scan, whose blocks are
    runs of ``boundaries_per_block`` window boundaries (no statistics pass).
    """
    reached = (
        classified.select(last_end_reached(F.col("wm_after"), size_ms, offset_ms).alias("end"), "wm_after")
        .groupBy("end").agg(F.min("wm_after").alias("fire_wm"))
        .select("end", "fire_wm", F.lit(0).alias("tag"))
    )
    wanted = (
        window_ends.select(F.col("window_end").alias("end")).distinct()
        .select("end", F.lit(None).cast("long").alias("fire_wm"), F.lit(1).alias("tag"))
    )
    cand = reached.unionByName(wanted).withColumn("neg_end", -F.col("end"))
    blocks = F.floor(F.col("neg_end") / F.lit(size_ms * boundaries_per_block)).cast("long")
    scanned = prefix_aggregate(cand, [], [F.col("neg_end"), F.col("tag")], [blocks],
                               [Measure("suffix_min", "min", F.col("fire_wm"))])
    return scanned.where(F.col("tag") == 1).select(
        F.col("end").alias("window_end"),
        F.coalesce(F.col("suffix_min"), F.lit(END_OF_INPUT_WATERMARK)).alias("watermark"),
    )
