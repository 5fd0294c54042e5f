"""Totals per key over all micro-batches so far, written at a cost that follows the batch.

Rewriting every key's total at each micro-batch costs as much as there are keys.
Here each micro-batch writes the totals of its own keys only. So that readers need
not go through all earlier batches, batches are merged like the digits of a binary
counter: batch 3 also takes in batches 0 to 2, batch 5 batch 4, batch 7 batches 0 to
6. The totals before any batch are then in a few folders, one for each 1 in its
number, and a key is written once for each doubling of the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def folders_before(batch_id: int) -> list[int]:
    """The batches whose folders together hold all batches before ``batch_id``, the newest first."""
    found = []
    while batch_id:
        found.append(batch_id - 1)
        batch_id &= batch_id - 1
    return found


class Totals:
    """Mergeable totals in ``path``, by ``keys``; ``merged`` are aggregates that combine partial totals.

    A folder is written with overwrite and depends on earlier ones only, so a
    replayed batch replaces its own attempt.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], merged: list[Column]):
        self.spark, self.path, self.keys, self.merged = spark, path, keys, merged

    def _read(self, batches: list[int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/v={batch}" for batch in batches])

    def before(self, batch_id: int, of: DataFrame, by: list[str] | None = None) -> DataFrame | None:
        """The totals of all earlier batches for the keys in ``of``, or for its values of some of them (``by``).

        None before the first batch.
        """
        if not batch_id:
            return None
        rows = self._read(folders_before(batch_id))
        by = self.keys if by is None else by
        if by:
            wanted = of.select(*[of[key].alias(f"__{key}") for key in by]).distinct()
            rows = rows.join(wanted, [rows[key].eqNullSafe(wanted[f"__{key}"]) for key in by], "left_semi")
        return rows.groupBy(*self.keys).agg(*self.merged)

    def add(self, batch_id: int, totals: DataFrame) -> None:
        """Adds the totals of one batch."""
        first = (batch_id + 1) & batch_id  # of the batches that this folder takes in
        earlier = [batch for batch in folders_before(batch_id) if batch >= first]
        rows = totals.unionByName(self._read(earlier)).groupBy(*self.keys).agg(*self.merged) if earlier else totals
        rows.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
