"""Visits: a key's clicks cut where it was inactive for a while."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators import udfs
from rill.operators.neighbours import with_earlier
from rill.operators.prefix import ROWS_PER_BLOCK
from rill.operators.running import running_aggregate

GAP_MS = 1_800_000

# The accumulator travels to the workers by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_session(clicks: DataFrame, key: str = "user", gap_ms: int = GAP_MS,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Adds ``session_start``, the time of the first click of each click's session.

    A click more than ``gap_ms`` after the key's click before begins a session.
    Clicks without a timestamp are left out; null keys form one group.
    """
    timed = clicks.where(F.col("timestamp").isNotNull())
    seen = with_earlier(timed, [key], ["timestamp", "seq"], [], "before", rows_per_block=rows_per_block)
    begins = F.col("before").isNull() | (F.col("timestamp") - F.col("before.timestamp") > gap_ms)
    # Times only grow along a key, so the newest start so far is the greatest one. Of clicks at the same time, the one
    # that begins a session comes first.
    started = seen.withColumn("begin", F.when(begins, F.col("timestamp"))).drop("before")
    return running_aggregate(started, key, F.col("begin"), "max", "session_start", order_col="timestamp",
                             tie_break=[F.col("begin").desc_nulls_last()], rows_per_block=rows_per_block).drop("begin")


class VisitSummary:
    """The default accumulator of a session: views, distinct pages, first and last page."""

    inputs = ["timestamp", "seq", "url"]
    result_type = "struct<session_end: long, pv: long, avg_pv: double, entry_url: string, exit_url: string>"

    @staticmethod
    def create() -> list:
        return [0, set(), None, None]

    @staticmethod
    def add(acc: list, timestamp: int, seq: int, url: str | None) -> list:
        return VisitSummary.merge(acc, [1, {url}, (timestamp, seq, url), (timestamp, seq, url)])

    @staticmethod
    def merge(acc: list, other: list) -> list:
        if acc[0] == 0 or other[0] == 0:
            return other if acc[0] == 0 else acc
        acc[1] |= other[1]
        place = lambda click: click[:2]
        return [acc[0] + other[0], acc[1], min(acc[2], other[2], key=place), max(acc[3], other[3], key=place)]

    @staticmethod
    def result(acc: list) -> tuple:
        views, pages, first, last = acc
        return last[0], views, views / len(pages), first[2], last[2]


def summarise_sessions(clicks: DataFrame, create: Callable[[], object], add: Callable[..., object],
                       merge: Callable[[object, object], object], result: Callable[[object], object],
                       inputs: list[str], result_type: str, key: str = "user", gap_ms: int = GAP_MS,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per session: the key, ``session_start`` and ``summary``, the result of a user's accumulator.

    Parts of a session are accumulated where their clicks are read and then
    merged, so a long session of a busy user is not the work of one task.
    """
    sessions = with_session(clicks, key, gap_ms, rows_per_block)
    return udfs.accumulate(sessions, [key, "session_start"], inputs, create, add, merge, result, result_type,
                           "summary")
