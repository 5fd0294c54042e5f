"""Running (per-record) aggregates in arrival order, and their latest values.

Each keyed stream aggregate has two forms:

* the *trace*: one output row per input row, the aggregate over all earlier
  rows of the key in ``seq`` order; built on ``prefix_aggregate`` so that a hot
  key or an unkeyed total is spread over many tasks;
* the *latest* value: a plain ``groupBy`` aggregate, which equals the last
  trace row per key and is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.prefix import (MAX_BLOCKS, ROWS_PER_BLOCK, Measure, OrderBlocks, key_blocks, order_blocks,
                                   prefix_aggregate)


def running_aggregate(df: DataFrame, key: str | None, value: Column, kind: str, out: str,
                      order_col: str = "seq", rows_per_block: int = ROWS_PER_BLOCK,
                      max_blocks: int = MAX_BLOCKS, tie_break: list[Column] | None = None,
                      blocks: OrderBlocks | None = None) -> DataFrame:
    """Adds ``out``: the running ``kind`` (sum, min, max, count) of ``value`` per key.

    Null values are ignored, as are rows before the first non-null value (the
    running value is null until then; a count starts at 0). A key with more
    than ``rows_per_block`` rows is scanned in blocks of the order; an unkeyed
    scan is always cut into them. ``blocks`` passes them when the caller already
    has them.
    """
    order = [F.col(order_col)] + (tie_break or [])
    measure = [Measure(out, kind, value)]
    blocks = blocks or order_blocks(df, order_col, rows_per_block, max_blocks)
    if key:
        scanned = prefix_aggregate(key_blocks(df, [key], blocks), [key], order, [F.col("__blk")], measure,
                                   split=F.col("__split"))
        return scanned.drop("__blk", "__split")
    return prefix_aggregate(df, [], order, [blocks.number()], measure, bounded_blocks=True)


def running_sum(pairs: DataFrame, key: str = "key", value: str = "value", out: str = "total",
                **kw) -> DataFrame:
    """Sum so far per key, one row per input pair."""
    return running_aggregate(pairs, key, F.col(value), "sum", out, **kw).select("seq", key, out)


def running_min(pairs: DataFrame, key: str = "key", value: str = "value", out: str = "low",
                **kw) -> DataFrame:
    """Minimum so far per key, one row per input pair."""
    return running_aggregate(pairs, key, F.col(value), "min", out, **kw).select("seq", key, out)


def running_total(pairs: DataFrame, value: str = "value", out: str = "total", **kw) -> DataFrame:
    """Sum so far over the whole stream, whatever the key."""
    return running_aggregate(pairs, None, F.col(value), "sum", out, **kw).select("seq", out)


def running_count(clicks: DataFrame, key: str = "user", out: str = "pv", **kw) -> DataFrame:
    """Number of rows so far per key (page views so far per user).

    Copies sharing a ``seq`` count one after the other, so they get
    consecutive values.
    """
    return running_aggregate(clicks, key, F.lit(1), "count", out, **kw)


def running_leader(clicks: DataFrame, key: str = "user", out_key: str | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """The most active key so far after every row, with its running count.

    The leader is the row at or before the current one with the greatest
    running count; a tie goes to the newer row (compare-and-replace unless the
    current leader is strictly greater). This is a running arg-max of
    ``(count, seq)``, scanned with the same block decomposition.
    """
    out_key = out_key or key
    blocks = order_blocks(clicks, "seq", rows_per_block, max_blocks)
    counted = running_count(clicks, key, "__pv", blocks=blocks)
    best = F.struct(F.col("__pv").alias("pv"), F.col("seq").alias("seq"), F.col(key).alias("k"))
    led = prefix_aggregate(counted, [], [F.col("seq"), F.col("__pv")], [blocks.number()],
                           [Measure("__lead", "max", best)], bounded_blocks=True)
    return led.select("seq", F.col("__lead.k").alias(out_key), F.col("__lead.pv").alias("pv"))


def latest_aggregate(df: DataFrame, key: str | None, value: Column, kind: str, out: str) -> DataFrame:
    """Current value of a keyed (or global) aggregate: one row per key."""
    agg = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}[kind](value).alias(out)
    return df.groupBy(key).agg(agg) if key else df.agg(agg)


def latest_leader(clicks: DataFrame, key: str = "user") -> DataFrame:
    """The current most active key and its count.

    Ties go to the key whose count reached the top value last, i.e. the
    greatest ``(count, last seq)``. Counting is a keyed aggregate (combined
    map-side); the arg-max over keys is a second, global max aggregate.
    """
    per_key = clicks.groupBy(key).agg(F.count(F.lit(1)).alias("pv"), F.max("seq").alias("last_seq"))
    top = per_key.agg(F.max(F.struct("pv", "last_seq", F.col(key).alias("k"))).alias("best"))
    return top.select(F.col("best.k").alias(key), F.col("best.pv").alias("pv"))


def count_window(clicks: DataFrame, key: str = "user", size: int = 3, slide: int = 2,
                 rows_per_block: int = ROWS_PER_BLOCK, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Sliding count window per key: at every ``slide``-th row of a key, the
    number of that key's rows among its last ``size`` rows.

    With rows numbered 1, 2, ... per key in ``seq`` order, the window fires at
    row n when n is a multiple of ``slide`` and covers min(n, size) rows.
    """
    numbered = running_count(clicks, key, "n", rows_per_block=rows_per_block, max_blocks=max_blocks)
    fired = numbered.where(F.pmod(F.col("n"), F.lit(slide)) == 0)
    return fired.select(key, "seq", "n", F.least(F.col("n"), F.lit(size)).cast("long").alias("pv"))


def count_window_sum(df: DataFrame, key: str = "key", value: str = "value", size: int = 3, slide: int = 2,
                     out: str = "total", rows_per_block: int = ROWS_PER_BLOCK,
                     max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Sliding count window reducing a value by sum: at every ``slide``-th row of a
    key, the sum of ``value`` over the key's last ``size`` rows.

    Rows with a null value are counted but add nothing; the sum is null where all
    values of the window are. It is a difference of running sums, P(n) - P(n - size),
    so the row ``size`` places back is fetched by an equi-join on (key, n) instead of
    a per-key window that would put a hot key into one task.
    """
    staged = key_blocks(df, [key], order_blocks(df, "seq", rows_per_block, max_blocks))
    scanned = prefix_aggregate(staged, [key], [F.col("seq"), F.col(value)], [F.col("__blk")],
                               [Measure("n", "count", F.lit(1)), Measure("__known", "count", F.col(value)),
                                Measure("__sum", "sum", F.coalesce(F.col(value), F.lit(0)))],
                               split=F.col("__split")).select(key, "seq", "n", "__known", "__sum")
    back = scanned.select(F.col(key).alias("__k"), (F.col("n") + F.lit(size)).alias("__n"),
                          F.col("__known").alias("__known_back"), F.col("__sum").alias("__sum_back"))
    fired = scanned.where(F.pmod(F.col("n"), F.lit(slide)) == 0)
    joined = fired.join(back, F.col(key).eqNullSafe(F.col("__k")) & (F.col("n") == F.col("__n")), "left")
    total = F.col("__sum") - F.coalesce("__sum_back", F.lit(0))
    return joined.select(key, "seq", "n", F.when(F.col("__known") > F.coalesce("__known_back", F.lit(0)), total)
                         .cast("long").alias(out))
