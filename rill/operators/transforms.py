"""Per-record transforms of the click stream: map, filter, flat-map and key-by.

All of them are narrow (no shuffle) except ``key_by``, which is the one
place where rows are deliberately routed by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_user(clicks: DataFrame) -> DataFrame:
    """Each click becomes its user name; repeats and nulls are kept."""
    return clicks.select("seq", "user")


def map_pair(clicks: DataFrame, key: str = "user") -> DataFrame:
    """Each click becomes ``(key, 1)``, the input of a keyed count."""
    return clicks.select(F.col(key), F.lit(1).cast("long").alias("one"))


def map_value(pairs: DataFrame, value: str = "value") -> DataFrame:
    """Keeps the value field of a pair, as a long."""
    return pairs.select(F.col(value).cast("long").alias(value))


def prefix_urls(clicks: DataFrame, prefix: str = "http://") -> DataFrame:
    """Puts a fixed prefix in front of every URL; a null URL stays null."""
    return clicks.select("seq", F.concat(F.lit(prefix), F.col("url")).alias("url"))


def filter_user(clicks: DataFrame, user: str) -> DataFrame:
    """Keeps the clicks of one user, compared exactly; null users never match."""
    return clicks.where(F.col("user") == F.lit(user))


def rewrite_users(clicks: DataFrame, rename: str, drop: str, rename_prefix: str = "Big") -> DataFrame:
    """Flat-map of users: the ``rename`` user gets ``rename_prefix`` in front, the
    ``drop`` user's clicks are removed, everything else passes unchanged.

    The rename wins when both names are equal. A null user passes through.
    """
    user = F.col("user")
    renamed = user == F.lit(rename)
    dropped = (user == F.lit(drop)) & ~renamed
    return clicks.where(~F.coalesce(dropped, F.lit(False))).select(
        "seq",
        F.when(renamed, F.concat(F.lit(rename_prefix), user)).otherwise(user).alias("user"),
    )


def key_by(df: DataFrame, key: str | Column, order: list[str] | None = None,
           num_partitions: int | None = None, balanced: bool = True) -> DataFrame:
    """Routes rows so that equal keys are brought together; rows are unchanged.

    With ``balanced`` (the default) rows are range-partitioned by the key and
    then ``order``: every key's rows form one contiguous run in the partition
    order, sorted by ``order``, and a hot key that holds a large share of the
    rows spans neighbouring partitions instead of filling one task. Without
    it, rows are hash-partitioned so each key sits in exactly one partition,
    however large. Null keys form one group.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    order_cols = [F.col(c) for c in (order or [])]
    if balanced:
        cols = [key_col, *order_cols]
        routed = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    else:
        routed = df.repartition(num_partitions, key_col) if num_partitions else df.repartition(key_col)
    if order_cols:
        routed = routed.sortWithinPartitions(key_col, *order_cols)
    return routed
