"""The manifest against a plain Merkle tree."""

from __future__ import annotations

import merkle
import pytest
from pyspark.sql import functions as F

from rill.llm import manifest

SCHEMA = "id long, text string, part string, path string"


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    names = [name for name, size in sizes.items() for _ in range(size)]
    return [(i * 7, None if i % 5 == 0 else f"Text {i} é" * (i % 3), name, "x") for i, name in enumerate(names)]


def proofs(rows):
    leaf = manifest.digest(F.col("id"), F.col("text"))
    return manifest.attach_proofs(rows.withColumn("digest", leaf), "digest", "part", "id", ["id", "path"])


@pytest.mark.parametrize("sizes", [
    {"b": 1}, {None: 1, "a": 8, "B": 9}, {"x": 64, "é": 65, "": 7, None: 130}, {f"g{i}": 1 + i % 3 for i in range(20)}])
def test_against_plain_tree(spark, sizes):
    rows = spark.createDataFrame(rows_of(sizes), SCHEMA).repartition(7)
    found = proofs(rows).collect()
    want = {row["id"]: row for row in merkle.manifest([r.asDict() for r in rows.collect()], ("id", "text"), "part", "id")}
    assert len(found) == len(want)
    for row in found:
        one = want[row.row["id"]]
        assert (row.leaf, row.subroot, row.root) == (one["leaf"], one["subroot"], one["root"])
        assert [tuple(step) for step in row.path] == one["path"]


def test_changes_are_noticed(spark):
    found = proofs(spark.createDataFrame(rows_of({"a": 30, "b": 3}), SCHEMA)).withColumn("id", F.col("row.id"))
    # a row whose text was changed leads to another root, its neighbours' proofs still hold
    other = F.when(F.col("id") == 14, manifest.digest(F.col("id"), F.lit("changed"))).otherwise(F.col("leaf"))
    folded = found.select("id", "root", manifest.fold(F.col("path"), other).alias("folded")).collect()
    assert {row.id for row in folded if row.folded != row.root} == {14}


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a", None, "x")] * 3 + [(4, None, None, None)] * 9, SCHEMA)
    found = proofs(rows).collect()
    assert len(found) == 12 and len({row.root for row in found}) == 1
    assert proofs(rows.limit(0)).count() == 0
