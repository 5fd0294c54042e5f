"""Skew-safe prefix aggregates ("running" values in arrival order).

A keyed stream aggregate emits one row per input row: the value of the
aggregate over all earlier rows of the same key. In a DataFrame this is an
analytic window ``partitionBy(key).orderBy(order)``, which puts every row of a
key into one task - a hot key (or the whole table, for an unkeyed running
total) then becomes a single-task bottleneck.

``prefix_aggregate`` avoids that with a two-level scan:

1. rows are cut into blocks that are contiguous in the order (for example a
   range of ``seq``), and the running value is computed inside each
   ``(key, block)`` partition;
2. the per-block totals are aggregated (map-side combined), and a running
   value over the blocks of a key gives the carry from all earlier blocks;
3. the carry is joined back on ``(key, block)`` and combined with the inner
   value.

The big side is shuffled once (for step 1) and the join reuses that
partitioning. ``order_blocks`` cuts the order at quantiles, so gaps in it leave
the blocks equally full. For keyed scans ``key_blocks`` cuts only hot keys (more
rows than a block holds), so other keys are one block each and only the later
blocks of hot keys carry anything. For an unkeyed scan the block summary is
bounded by the number of blocks, which ``order_blocks`` caps, so it is
broadcast. Inputs of every size take the same plan.

Supported aggregates are the associative ones the jobs need: ``sum``,
``count``, ``min`` and ``max`` (``max`` also works on structs, which gives
arg-max scans).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default block sizing. A block is the unit of work of the inner window; the
# number of blocks bounds the unkeyed block summary and the number of hot keys.
# Past ROWS_PER_BLOCK * MAX_BLOCKS rows, blocks grow with the input.
ROWS_PER_BLOCK = 1 << 16
MAX_BLOCKS = 1 << 15


@dataclass(frozen=True)
class Measure:
    """One running aggregate: output name, kind, input expression.

    ``exclusive`` makes the value cover only the rows strictly before the
    current one (the "state before this row").
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    raise ValueError(f"unsupported running aggregate: {kind}")


def _merge(kind: str, c: Column) -> Column:
    """Aggregate that combines partial results of ``kind``."""
    return F.sum(c) if kind in ("sum", "count") else _agg(kind, c)


def _combine(kind: str, inner: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(inner + carry, inner, carry)
    if kind == "count":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "min":
        return F.least(inner, carry)
    return F.greatest(inner, carry)


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.IntegralType, T.FractionalType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(None).cast(dtype)


@dataclass(frozen=True)
class OrderBlocks:
    """Ranges of a numeric order column that hold about ``rows`` rows each.

    ``bounds`` are the first values of all blocks but the first. Rows with equal
    order values share a block; null values, which sort first, are in the first.
    """

    column: str
    bounds: tuple[int, ...]
    rows: int

    def number(self) -> Column:
        """The block of a row: how many bounds are at or below its value, by binary search."""
        if not self.bounds:
            return F.lit(0).cast("long")
        bounds = F.split(F.lit(",".join(map(str, self.bounds))), ",").cast("array<bigint>")  # folded into a constant
        steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(self.bounds).bit_length()))])
        found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(bounds, at + step - 1) <= F.col(self.column), at + step).otherwise(at))
        return found.cast("long")


def order_blocks(df: DataFrame, order_col: str, rows_per_block: int = ROWS_PER_BLOCK,
                 max_blocks: int = MAX_BLOCKS) -> OrderBlocks:
    """Cuts a numeric order column into about ``count / rows_per_block`` blocks, at most ``max_blocks``.

    The bounds are approximate quantiles, from a count and one aggregate that is
    combined map-side.
    """
    n = df.agg(F.count(order_col)).first()[0]
    rows = max(1, rows_per_block, -(-n // max_blocks))
    blocks = -(-n // rows)
    if blocks < 2:
        return OrderBlocks(order_col, (), rows)
    shares = F.split(F.lit(",".join(str(i / blocks) for i in range(1, blocks))), ",").cast("array<double>")
    cuts = df.agg(F.percentile_approx(order_col, shares, 10 * blocks)).first()[0]
    return OrderBlocks(order_col, tuple(sorted({int(cut) + 1 for cut in cuts})), rows)


def key_blocks(df: DataFrame, keys: list[str], blocks: OrderBlocks) -> DataFrame:
    """Adds ``__blk`` and ``__split``: blocks for a keyed scan.

    Only hot keys - those with more rows than a block holds - are cut, at the
    bounds of ``blocks``; every other key is one block (0). There are fewer hot
    keys than ``max_blocks``, so their table is broadcast and no row is shuffled
    by its key alone.
    """
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > blocks.rows).select(
        *[F.col(k).alias(f"__hk{i}") for i, k in enumerate(keys)], F.lit(True).alias("__hot"))
    cond = [df[k].eqNullSafe(hot[f"__hk{i}"]) for i, k in enumerate(keys)]
    split = F.coalesce("__hot", F.lit(False))
    return df.join(F.broadcast(hot), cond, "left").select(
        *df.columns, F.when(split, blocks.number()).otherwise(F.lit(0).cast("long")).alias("__blk"),
        split.alias("__split"))


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[Column], blocks: list[Column],
                     measures: list[Measure], bounded_blocks: bool = False,
                     split: Column | None = None) -> DataFrame:
    """Adds one column per measure holding its running value in ``order``.

    ``keys`` partition the scan (an empty list scans the whole table); null
    keys form one group. ``blocks`` must be monotone in ``order`` within a
    key: every row of an earlier block comes before every row of a later one.
    ``bounded_blocks`` declares that the number of distinct block values is
    capped (as with ``order_blocks``), which allows broadcasting the block
    summary of an unkeyed scan. ``split`` marks the rows of keys that span
    more than one block (see ``key_blocks``); only those enter the block
    summary, and only carries from earlier blocks are joined back.
    """
    if not blocks:
        blocks = [F.lit(0).cast("long")]
        bounded_blocks = True
    bnames = [f"__blk{i}" for i in range(len(blocks))]
    kv = [f"__kv{i}" for i in range(len(keys))]
    kn = [f"__kn{i}" for i in range(len(keys))]
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)

    staged = df.select(
        "*",
        *[b.alias(n) for b, n in zip(blocks, bnames)],
        *[F.coalesce(F.col(k), _default_for(dtypes[k])).alias(v) for k, v in zip(keys, kv)],
        *[F.col(k).isNull().alias(n) for k, n in zip(keys, kn)],
    )
    kcols = kv + kn
    part = kcols + bnames

    inner_incl = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner_excl = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner_cols = [
        _agg(m.kind, m.expr).over(inner_excl if m.exclusive else inner_incl).alias(f"__in_{m.name}")
        for m in measures
    ]
    scanned = staged.select("*", *inner_cols)

    # One total per (key, block); kinds that share the same input are computed once.
    totals = {}
    for m in measures:
        totals.setdefault((m.kind, str(m.expr)), (f"__tot{len(totals)}", m))
    summed = staged if split is None else staged.where(split)
    summary = summed.groupBy(*part).agg(*[_agg(m.kind, m.expr).alias(name) for name, m in totals.values()])
    carry_w = (Window.partitionBy(*kcols) if kcols else Window).orderBy(*bnames).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[_merge(m.kind, F.col(name)).over(carry_w).alias(f"__carry_{name}") for name, m in totals.values()],
    )
    # A block without earlier blocks has no carry; leaving it out keeps the
    # joined table to the later blocks of split keys.
    has_carry = F.lit(False)
    for name, _ in totals.values():
        has_carry = has_carry | F.col(f"__carry_{name}").isNotNull()
    carry = carry.where(has_carry)
    if not kcols and bounded_blocks:
        carry = F.broadcast(carry)

    joined = scanned.join(carry, on=part, how="left")
    out = joined.select(
        *df.columns,
        *[
            _combine(m.kind, F.col(f"__in_{m.name}"),
                     F.col(f"__carry_{totals[(m.kind, str(m.expr))][0]}")).alias(m.name)
            for m in measures
        ],
    )
    return out
