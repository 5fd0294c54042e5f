"""A Merkle manifest of a table: one digest for everything, and a proof for every row.

Rows are leaves, in groups. Within a group, runs of eight nodes are hashed into a
parent until one is left, the group's root; the groups' roots are combined in the
same way. Every node is labelled with the interval of leaf ranks that it covers:

- a node's ancestors are the nodes of higher levels whose intervals contain its
  own; cut into buckets of the parent level's width, that is an equality join;
- its siblings cover what is left of the parent's interval without its own.

Paths are handed down from the root, so each level is joined once with the one
above it and only the last join is as long as the table. Leaves are ranked by a
distributed sort; no group has to fit in a task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.session import fresh_dir

FAN_OUT = 8
DIGEST_CHARS = 64
PATH = "array<struct<before: string, after: string>>"


def framed(value: Column) -> Column:
    """A value as text that cannot run into its neighbours: its length in bytes, a colon, the value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*values: Column) -> Column:
    """The digest of a row with these values, in lower-case hex."""
    return F.sha2(F.concat(*[framed(value) for value in values]), 256)


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the leaf's up."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def fold(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_ranks(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds ``low``, a row's rank within its ``group`` from 0, ``high``, one more, and the group's ``size``."""
    placed = _stored(leaves.orderBy("group", *order).withColumn("at", F.monotonically_increasing_id()),
                     f"{folder}/sorted")
    part = F.shiftright("at", 33)  # the ids count up within each partition of the sort
    group = Window.partitionBy("group")
    runs = placed.groupBy("group", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        "group", "part", F.sum("n").over(group).alias("size"),
        (F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    ranked = placed.withColumn("part", part).join(_stored(runs, f"{folder}/runs"), ["group", "part"])
    return ranked.withColumn("low", F.col("at") + F.col("shift")).withColumn("high", F.col("low") + 1).drop(
        "at", "part", "shift")


def _run_of(node: str, width: int) -> Column:
    """The run of eight nodes of a width that a node belongs to."""
    return F.expr(f"`{node}` div {FAN_OUT * width}")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes above those of a width; ``inner`` has the digests of each run, one after the other."""
    runs = nodes.where(F.col("size") > width).groupBy("group", "size", _run_of("low", width).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("nodes"))
    runs = runs.withColumn("inner", F.concat_ws("", F.col("nodes.digest")))
    return runs.select("group", "size", F.element_at("nodes", 1)["low"].alias("low"),
                       F.element_at("nodes", -1)["high"].alias("high"), F.sha2("inner", 256).alias("digest"), "inner")


def _attach(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Hands paths down from the parents to nodes of a width; the siblings of each node come first."""
    above = parents.select("group", _run_of("low", width).alias("run"), F.col("low").alias("from"),
                           F.col("high").alias("to"), F.col("inner").alias("digests"), F.col("path").alias("upper"),
                           "subroot", "root")
    inside = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
    joined = nodes.withColumn("run", _run_of("low", width)).join(above, ["group", "run"]).where(inside)
    start = F.expr(f"int((low - from) div {width}) * {DIGEST_CHARS}")
    rest = F.struct(F.substring("digests", F.lit(1), start).alias("before"),
                    F.substring("digests", start + (DIGEST_CHARS + 1), F.length("digests")).alias("after"))
    return joined.select(*nodes.columns, F.concat(F.array(rest), "upper").alias("path"), "subroot", "root")


def _with_paths(leaves: DataFrame, folder: str, tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``path``, ``subroot`` and ``root`` to ranked leaves.

    tops: gives the paths above the groups' roots, from a table of ``group`` and
    ``digest``.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).head()[0] or 0
    while width < largest:
        levels.append(_stored(_parents(levels[-1], width), f"{folder}/level-{len(levels)}"))
        width *= FAN_OUT
    is_root = (F.col("low") == 0) & (F.col("high") == F.col("size"))
    # A run of one node has the interval of that node, so a group's root is the last node with its whole interval.
    at_level = [level.where(is_root & (F.col("size") > FAN_OUT ** (i - 1) if i else F.col("size") == 1)
                            & (F.col("size") <= FAN_OUT ** i)) for i, level in enumerate(levels)]
    upper = tops(functools.reduce(DataFrame.unionByName, [roots.select("group", "digest") for roots in at_level]))
    below: DataFrame | None = None
    for i in reversed(range(len(levels))):
        found = at_level[i].join(upper, "group")
        if below is not None:
            found = found.unionByName(_attach(levels[i].where(F.col("size") > FAN_OUT ** i), below, FAN_OUT ** i))
        below = found
    return below


def attach_proofs(rows: DataFrame, leaf: str, group: str, order: str, kept: list[str]) -> DataFrame:
    """``row``, a struct of each row's ``kept`` columns, with ``leaf``, ``subroot``, ``root`` and ``path``.

    leaf: the column with the digest of a row. group, order: the columns that name
    its group and its place there; ties are ordered by digest. Groups are ordered
    by name in UTF-8 bytes, null first. ``path`` has the siblings of the row's node
    at each level, from the leaf's up: the digests before and after it.

    A null place comes first; rows that are equal in all of this are leaves of
    their own. An empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "manifest")
    # A name that is never null and sorts like the groups.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(name.alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                         F.struct(*kept).alias("kept"))
    ranked = _with_ranks(_stored(leaves, f"{folder}/leaves"), ["order", "digest"], f"{folder}/rows").drop("order")

    def tops(roots: DataFrame) -> DataFrame:
        """The groups' roots are the leaves of one more tree."""
        every = _with_ranks(roots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), ["name"],
                            f"{folder}/groups")
        found = _with_paths(every, f"{folder}/groups", lambda top: top.select(
            "group", F.expr(f"cast(array() as {PATH})").alias("path"), F.lit("").alias("subroot"),
            F.col("digest").alias("root")))
        return _stored(found.select(F.col("name").alias("group"), "path", F.col("digest").alias("subroot"), "root"),
                       f"{folder}/tops")

    found = _with_paths(_stored(ranked, f"{folder}/ranked"), folder, tops)
    return found.select(F.col("kept").alias("row"), F.col("digest").alias("leaf"), "subroot", "root", "path")
