"""Word counts over an unbounded stream of lines.

``word_count_updates`` keeps current counts in Spark's state store (update
mode). ``RunningWordCounts`` emits one row per incoming token with its
word's running count: each micro-batch is numbered with the same prefix scan
as the bounded trace, seeded with the counts of earlier batches, which are
kept under the job's folder.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rill.operators.words import LINES_PER_BLOCK, running_word_counts, tokenize
from rill.streaming.order import check_order
from rill.streaming.totals import Totals

TRACE_SCHEMA = "file string, line_no int, pos int, word string, n long"

# Python callbacks of this module travel to the workers by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_count_updates(lines: DataFrame, value: str = "value") -> DataFrame:
    """Streaming word counts; in update mode each trigger emits the new count of
    every word that changed. Counts never expire."""
    tokens = tokenize(lines.select(value), value, keep=[])
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _running_count(key: tuple, chunks, state: GroupState):
    """Per word: number the micro-batch's tokens in (file, line_no, pos) order,
    continuing from the count kept in the state."""
    seen = state.get[0] if state.exists else 0
    frames = [c for c in chunks if len(c)]
    if not frames:
        return
    tokens = pd.concat(frames, ignore_index=True).sort_values(["file", "line_no", "pos"], kind="stable")
    tokens["n"] = range(seen + 1, seen + 1 + len(tokens))
    state.update((seen + len(tokens),))
    yield tokens[["file", "line_no", "pos", "word", "n"]]


def word_count_trace(lines: DataFrame) -> DataFrame:
    """One output row per incoming token with the running count of its word.

    The per-word count lives in keyed state; within a micro-batch a word's
    tokens are numbered in (file, line_no, pos) order, and batches arrive in
    the source's order.
    """
    tokens = tokenize(lines.select("file", "line_no", "value"))
    return tokens.groupBy("word").applyInPandasWithState(
        _running_count, TRACE_SCHEMA, "seen long", "append", GroupStateTimeout.NoTimeout)


class RunningWordCounts:
    """A ``foreachBatch`` function emitting per-token running word counts.

    Output rows go to ``<work_dir>/tokens/batch_id=N`` and the counts of the
    batch's words to ``<work_dir>/counts`` (see ``rill.streaming.totals``), both
    with overwrite, so a batch that Spark replays replaces its own attempt. Lines of a file must
    arrive in line order and files in path order; a batch that starts before the
    end of an earlier one raises an error.
    """

    def __init__(self, work_dir: str, lines_per_block: int = LINES_PER_BLOCK):
        self.work_dir = work_dir
        self.lines_per_block = lines_per_block

    @property
    def output_path(self) -> str:
        return f"{self.work_dir}/tokens"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        check_order(batch, ["file", "line_no"], self.work_dir, batch_id)
        tokens = tokenize(batch.select("file", "line_no", "value"))
        numbered = running_word_counts(tokens, self.lines_per_block)
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        totals = Totals(spark, f"{self.work_dir}/counts", ["word"], [F.sum("n").alias("n")])
        before = totals.before(batch_id, counts)
        if before is not None:
            numbered = numbered.join(before.withColumnRenamed("n", "__seen"), "word", "left").select(
                "file", "line_no", "pos", "word", (F.col("n") + F.coalesce(F.col("__seen"), F.lit(0))).alias("n"))
        numbered.select("file", "line_no", "pos", "word", "n").write.mode("overwrite").parquet(
            f"{self.output_path}/batch_id={batch_id}")
        totals.add(batch_id, counts)
