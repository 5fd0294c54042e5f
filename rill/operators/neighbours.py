"""The row before or after each row of a key, without one task per key.

``lag`` and ``lead`` over a key's rows put a hot key into one task. The row before
is also a running maximum: the greatest earlier row by the order columns. So it is
found with the prefix scan, which cuts hot keys into blocks and carries only one
row from block to block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.prefix import ROWS_PER_BLOCK, Measure, key_blocks, order_blocks, prefix_aggregate


def with_earlier(df: DataFrame, keys: list[str], order: list[str], values: list[str], out: str,
                 where: Column | None = None, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Adds ``out``: a struct with the order columns and ``values`` of the row before, or null.

    keys: null keys form one group. order: the first column is a number that is
    never null; of equal rows, either comes first. With ``where`` the newest
    earlier row that fits is taken, so that rows of one kind find their state in
    rows of another (an as-of join of two tables in one).
    """
    row = F.struct(*dict.fromkeys([*order, *values]))
    return _scan(df, keys, order, Measure(out, "max", row if where is None else F.when(where, row), True),
                 rows_per_block)


def with_later(df: DataFrame, keys: list[str], order: list[str], values: list[str], out: str,
               rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Adds ``out``: a struct with the order columns and ``values`` of the row after, or null."""
    row = F.struct(*dict.fromkeys([*order, *values]))
    return _scan(df, keys, order, Measure(out, "min", row, True), rows_per_block, backwards=True)


def _scan(df: DataFrame, keys: list[str], order: list[str], measure: Measure, rows_per_block: int,
          backwards: bool = False) -> DataFrame:
    blocked = key_blocks(df, keys, order_blocks(df, order[0], rows_per_block))
    block = -F.col("__blk") if backwards else F.col("__blk")
    columns = [F.col(c).desc() if backwards else F.col(c).asc() for c in order]
    return prefix_aggregate(blocked, keys, columns, [block], [measure], split=F.col("__split")).drop(
        "__blk", "__split")
