"""Running aggregates on streams: current values per key, kept in the state store.

Spark's update mode emits, per micro-batch, the new value of every key that
changed; the changelog sink lands those updates exactly once and the current
state is the newest update per key. Counts never expire, so the state grows
with the number of keys; use the RocksDB state store for large key sets.
"""

from __future__ import annotations

import pickle
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rill.operators.prefix import Measure, order_blocks, prefix_aggregate
from rill.operators.running import running_aggregate
from rill.streaming import sinks
from rill.streaming.order import check_order
from rill.streaming.totals import Totals


def keyed_aggregate(stream: DataFrame, key: str | None, value: Column, kind: str, out: str) -> DataFrame:
    """A streaming keyed (or global) aggregate for update mode."""
    agg = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}[kind](value).alias(out)
    return stream.groupBy(key).agg(agg) if key else stream.agg(agg)


def user_counts(stream: DataFrame, key: str = "user") -> DataFrame:
    """Per key: rows so far and the greatest seq, the arrival at which the count
    last changed (used to break ties between equally active keys)."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("pv"), F.max("seq").alias("last_seq"))


def run_latest(spark: SparkSession, updates: DataFrame, keys: list[str], work_dir: str,
               trigger: dict | None = None, base: str | None = None) -> DataFrame:
    """Runs an update-mode aggregate into a changelog under ``work_dir`` and returns
    the current value per key. Rerunning with the same ``work_dir`` resumes
    from the checkpoint. ``base`` is a compaction of the changelog
    (``rill.streaming.sinks.compact_changelog``) to read instead of its older
    batches."""
    query = sinks.start(updates, f"{work_dir}/checkpoint", sink=sinks.changelog(f"{work_dir}/changes"),
                        output_mode="update", trigger=trigger)
    sinks.run_to_end(query)
    return sinks.latest_per_key(spark, f"{work_dir}/changes", keys, base)


def leader_of(counts: DataFrame, key: str = "user") -> DataFrame:
    """The key with the greatest count; ties go to the greatest last seq."""
    best = counts.agg(F.max(F.struct("pv", "last_seq", F.col(key).alias("k"))).alias("b"))
    return best.select(F.col("b.k").alias(key), F.col("b.pv").alias("pv"))


# Python callbacks defined here travel to the workers by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, inner: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(inner + carry, inner, carry)
    if kind == "count":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    return F.least(inner, carry) if kind == "min" else F.greatest(inner, carry)


class RunningTrace:
    """A ``foreachBatch`` function emitting one row per input row with the running
    aggregate of its key (or of the whole stream), as a keyed stream reduce does.

    Each micro-batch is scanned in arrival (seq) order with the block
    decomposition of the batch jobs and seeded with the totals of earlier
    batches, of which each batch writes only its own keys (see
    ``rill.streaming.totals``). With ``leader`` the output is the running most
    active key (ties to the newer row), seeded with the leader of earlier
    batches. Output and state are written under the batch id with overwrite, so
    a replayed batch replaces its own attempt. A batch that
    starts before the end of an earlier one raises an error.
    """

    def __init__(self, work_dir: str, key: str | None, value: str | None, kind: str, out: str,
                 leader: bool = False):
        self.work_dir = work_dir
        self.key = key
        self.value = value
        self.kind = kind
        self.out = out
        self.leader = leader

    @property
    def output_path(self) -> str:
        return f"{self.work_dir}/trace"

    def _state(self, batch_id: int) -> str:
        return f"{self.work_dir}/state/v={batch_id}"

    def _seed(self, scanned: DataFrame, prev: DataFrame | None) -> DataFrame:
        if prev is None:
            return scanned.withColumn("__v", F.lit(None).cast("long"))
        if self.key:
            carried = prev.withColumnRenamed(self.key, "__k")
            return scanned.join(carried, scanned[self.key].eqNullSafe(F.col("__k")), "left").drop("__k")
        # An unkeyed aggregate carries one value.
        return scanned.withColumn("__v", F.lit(prev.first()["__v"]).cast("long"))

    def _leader(self, traced: DataFrame, batch_id: int) -> DataFrame:
        spark = traced.sparkSession
        best = F.struct(F.col(self.out).alias("pv"), F.col("seq").alias("seq"), F.col(self.key).alias("k"))
        led = prefix_aggregate(traced, [], [F.col("seq"), F.col(self.out)], [order_blocks(traced, "seq").number()],
                               [Measure("__lead", "max", best)], bounded_blocks=True)
        if batch_id > 0:
            carried = spark.read.parquet(f"{self._state(batch_id - 1)}/leader").first()
            if carried is not None and carried["pv"] is not None:
                seed = F.struct(F.lit(carried["pv"]).cast("long").alias("pv"),
                                F.lit(carried["seq"]).cast("long").alias("seq"),
                                F.lit(carried["k"]).cast("string").alias("k"))
                led = led.withColumn("__lead", F.greatest(F.col("__lead"), seed))
        return led.select("seq", F.col("__lead.k").alias(self.key), F.col("__lead.pv").alias("pv"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        value = F.col(self.value) if self.value else F.lit(1)
        keys = [self.key] if self.key else []
        rows = batch.persist()
        try:
            check_order(rows, ["seq"], self.work_dir, batch_id)
            own = rows.groupBy(*keys).agg(_AGG[self.kind](value).cast("long").alias("__v"))
            totals = Totals(spark, f"{self.work_dir}/totals", keys, [_MERGE[self.kind]("__v").cast("long").alias("__v")])
            prev = totals.before(batch_id, own)
            scanned = running_aggregate(rows, self.key, value, self.kind, "__in")
            seeded = self._seed(scanned, prev)
            traced = seeded.withColumn(self.out, _combine(self.kind, F.col("__in"), F.col("__v"))).drop("__in", "__v")
            if self.leader:
                traced = self._leader(traced, batch_id).persist()
                top = traced.agg(F.max(F.struct("pv", "seq", F.col(self.key).alias("k"))).alias("t")).select("t.*")
                top.write.mode("overwrite").parquet(f"{self._state(batch_id)}/leader")
            traced.write.mode("overwrite").parquet(f"{self.output_path}/batch_id={batch_id}")
            totals.add(batch_id, own)
            traced.unpersist()
        finally:
            rows.unpersist()


def _fold(kind: str, acc, value):
    if value is None or value != value:
        return acc
    value = int(value)
    if acc is None:
        return 1 if kind == "count" else value
    if kind == "count":
        return acc + 1
    if kind == "sum":
        return acc + value
    return min(acc, value) if kind == "min" else max(acc, value)


def keyed_running_state(stream: DataFrame, key: str, value: str | None, kind: str, out: str,
                        fold=None, value_type: str = "long") -> DataFrame:
    """Per-row running values per key kept in Spark's keyed state (the
    alternative to ``RunningTrace`` for very many keys).

    ``kind`` is sum, count, min or max; with ``fold`` a user function
    ``fold(acc, value)`` replaces it (the first value of a key seeds it).

    Each trigger touches only the keys present in its micro-batch: their rows
    are numbered in seq order from the value kept in the state store. Use with
    append output mode into a file sink; a key's rows of one micro-batch are
    handled together, so the trigger size bounds the work of a hot key.
    """
    def run(group_key, chunks, state):
        acc = state.get[0] if state.exists else None
        frames = [c for c in chunks if len(c)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")
        values = rows[value].tolist() if value else [1] * len(rows)
        outs = []
        for v in values:
            if fold is None:
                acc = _fold(kind, acc, v)
            else:
                acc = v if acc is None else fold(acc, v)
            outs.append(acc)
        state.update((acc,))
        yield pd.DataFrame({"seq": rows["seq"].tolist(), key: [group_key[0]] * len(rows), out: outs})

    cols = ["seq", key] + ([value] if value else [])
    return stream.select(*cols).groupBy(key).applyInPandasWithState(
        run, f"seq long, {key} string, {out} {value_type}", f"acc {value_type}", "append",
        GroupStateTimeout.NoTimeout)


def stream_accumulate(stream: DataFrame, group_by: list[str], inputs: list[str], create, add, result,
                      return_type: str = "double", out: str = "result") -> DataFrame:
    """A user accumulator per group on a stream (create, add, result), kept in
    keyed state between micro-batches.

    Each trigger folds the group's new rows into its accumulator and emits the
    current result; use update mode into a changelog and read the newest row
    per group. The accumulator is stored pickled, so it may be any Python
    value (a set of users and a count, for example).
    """
    out_ddl = ", ".join(f"`{c}` {stream.schema[c].dataType.simpleString()}" for c in group_by)
    names = [*group_by, out]

    def run(group_key, chunks, state):
        acc = pickle.loads(state.get[0]) if state.exists else create()
        for chunk in chunks:
            for row in chunk[inputs].itertuples(index=False, name=None):
                acc = add(acc, *(None if v is None or v != v else v for v in row))
        state.update((pickle.dumps(acc),))
        yield pd.DataFrame([(*group_key, result(acc))], columns=names)

    columns = list(dict.fromkeys([*group_by, *inputs]))
    return stream.select(*columns).groupBy(*group_by).applyInPandasWithState(
        run, f"{out_ddl}, `{out}` {return_type}", "acc binary", "update", GroupStateTimeout.NoTimeout)
