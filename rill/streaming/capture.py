"""The change-capture job: snapshot plus log of the listed tables, as JSON envelopes.

Two ways to run it:

* ``CaptureJob`` - incremental runs over a change feed table. Each run
  processes the feed up to a stop offset, snapshots tables that are newly
  listed (and back-fills their earlier changes from the feed), removes copies
  of changes already emitted, and records its progress in a checkpoint
  folder. A restart, with the same or a longer table list, neither loses nor
  repeats a change, whatever offset the previous run stopped at.
* ``capture_stream`` - a Structured Streaming query over a feed stream (Kafka
  or a folder), checkpointing at every trigger (every 3 s by default) and
  resuming from its checkpoint; copies of landed changes are left out.

Connection details (host, port, login) say where the captured database and
its log live; with the table stand-ins they are only recorded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.operators import cdc
from rill.streaming import sinks

MODES = ("initial", "latest")
ENVELOPE_COLUMNS = [*cdc.CHANGE_COLUMNS, "envelope"]
# Layout of the capture job's output: one folder per run, then per log file, so
# that a restart can prune the emitted changes to the log files it touches.
OUTPUT_SCHEMA = ("db string, tbl string, pk long, op string, pos long, `row` int, before string, after string, "
                 "envelope string, run int, file string")


@dataclass(frozen=True)
class Connection:
    """Where the captured database lives. Never hard-coded; passed by the caller."""

    host: str | None = None
    port: int | None = None
    login: str | None = None
    server_time_zone: str = "Asia/Shanghai"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def check_mode(mode: str) -> None:
    """Only the two start modes exist; anything else is an error."""
    if mode not in MODES:
        raise ValueError(f"start mode must be one of {MODES}, not {mode!r}")


class CaptureJob:
    """Incremental change capture with per-table progress in ``work_dir``.

    ``out/run=N/file=F`` holds the rows emitted by run N from log file F (and
    snapshot rows under their snapshot file); ``state/run=N`` the tables
    captured so far with their start positions and the feed offset reached.
    """

    def __init__(self, spark: SparkSession, work_dir: str, connection: Connection | None = None):
        self.spark = spark
        self.work_dir = work_dir
        self.connection = connection or Connection()

    def _last_run(self) -> int:
        state = _read_or_none(self.spark, f"{self.work_dir}/state")
        last = state.agg(F.max("run")).first()[0] if state is not None else None
        return -1 if last is None else int(last)

    def _emitted(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(OUTPUT_SCHEMA).parquet(f"{self.work_dir}/out")
        except AnalysisException:
            return None

    def output(self) -> DataFrame:
        """Every row emitted so far, with its envelope."""
        return self._emitted().select(*ENVELOPE_COLUMNS)

    def run(self, snapshot: DataFrame, feed: DataFrame, databases: str = cdc.DEFAULT_DATABASES,
            tables: str = cdc.DEFAULT_TABLES, mode: str = "initial", stop_offset: int | None = None,
            start_file: str = "mysql-bin.000004", start_pos: int = 4) -> int:
        """One capture run over the feed offsets up to ``stop_offset`` (all if None).

        Returns the run number. A run that failed midway is redone by calling
        again: it takes the same run number and overwrites its own output.
        """
        check_mode(mode)
        spark = self.spark
        last = self._last_run()
        run_id = last + 1
        prev = spark.read.parquet(f"{self.work_dir}/state/run={last}") if last >= 0 else None
        prev_end = prev.agg(F.max("feed_offset")).first()[0] if prev is not None else None

        listed = snapshot.where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
        window = feed if stop_offset is None else feed.where(F.col("offset") <= F.lit(stop_offset))
        changes = cdc.change_rows(window).where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
        # A table that was empty at snapshot time is known from its changes only.
        wanted = listed.select("db", "tbl").unionByName(changes.select("db", "tbl")).distinct()
        if mode == "initial":
            wanted = wanted.join(cdc.snapshot_positions(listed), ["db", "tbl"], "left")
        else:
            wanted = wanted.select("db", "tbl", F.lit(start_file).alias("snapshot_file"),
                                   F.lit(start_pos).cast("long").alias("snapshot_pos"))
        if prev is not None:
            known = prev.select("db", "tbl", "snapshot_file", "snapshot_pos")
            new_tables = wanted.join(known.select("db", "tbl"), ["db", "tbl"], "left_anti")
            tracked = known.unionByName(new_tables)
        else:
            new_tables, tracked = wanted, wanted

        if prev_end is not None:
            # Tables already captured continue after the offset reached; newly
            # listed tables are back-filled from the start of the feed.
            fresh = new_tables.select("db", "tbl", F.lit(True).alias("__new"))
            changes = changes.join(fresh, ["db", "tbl"], "left").where(
                F.col("__new").isNotNull() | (F.col("offset") > F.lit(prev_end))).drop("__new")
        changes = cdc.changes_after_positions(cdc.unique_changes(changes), tracked)
        emitted = self._emitted()
        if emitted is not None:
            # Only emitted changes from log files this run touches can collide;
            # the (db, tbl, file) set is small, which prunes before the shuffle.
            touched = changes.select("db", "tbl", "file").distinct()
            done = emitted.where(F.col("op") != "r").select(*cdc.CHANGE_KEY).join(
                touched, ["db", "tbl", "file"], "left_semi")
            changes = changes.join(done, cdc.CHANGE_KEY, "left_anti")
        rows = changes.select(*cdc.CHANGE_COLUMNS)
        if mode == "initial":
            first_seen = listed.join(new_tables.select("db", "tbl"), ["db", "tbl"], "left_semi")
            rows = cdc.snapshot_rows(first_seen).select(*cdc.CHANGE_COLUMNS).unionByName(rows)
        cdc.with_envelope(rows).write.mode("overwrite").partitionBy("file").parquet(
            f"{self.work_dir}/out/run={run_id}")

        reached = window.agg(F.max("offset")).first()[0]
        if prev_end is not None:
            reached = prev_end if reached is None else max(reached, prev_end)
        tracked.select("*", F.lit(reached).cast("long").alias("feed_offset")).write.mode("overwrite").parquet(
            f"{self.work_dir}/state/run={run_id}")
        return run_id


class LandedChanges:
    """A ``foreachBatch`` function that lands each change once, however often and late it is delivered.

    The landed changes are in folders by log file, ``log_file=<name in hex>/batch_id=N``.
    They are also the memory of what was seen: a micro-batch reads the keys in the
    folders of its own log files only, so its work doesn't grow with the feed, and no
    other state is kept. A batch that Spark replays leaves its own attempt out and
    replaces it.
    """

    FOLDERS = ["log_file", "batch_id"]

    def __init__(self, path: str):
        self.path = path

    def seen(self, spark: SparkSession, log_files: list[str], batch_id: int) -> DataFrame | None:
        """The keys of changes from these log files that earlier micro-batches have landed."""
        keys = spark.read.option("basePath", self.path).schema(
            "db string, tbl string, file string, pos long, `row` int, log_file string, batch_id long")
        try:
            return keys.parquet(f"{self.path}/log_file={{{','.join(log_files)}}}").where(
                F.col("batch_id") < batch_id).select(*cdc.CHANGE_KEY)
        except AnalysisException:  # none of them has a folder yet
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = cdc.unique_changes(batch).withColumn("log_file", F.hex("file")).persist()
        try:
            log_files = [row.log_file for row in changes.select("log_file").distinct().collect()]
            seen = self.seen(batch.sparkSession, log_files, batch_id) if batch_id and log_files else None
            new = changes if seen is None else changes.join(seen, cdc.CHANGE_KEY, "left_anti")
            landed = cdc.with_envelope(new.select(*cdc.CHANGE_COLUMNS, "ts_ms", "log_file"), F.col("ts_ms"))
            landed.drop("ts_ms").withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy(*self.FOLDERS).parquet(self.path)
        finally:
            changes.unpersist()


def capture_stream(spark: SparkSession, snapshot: DataFrame, feed_stream: DataFrame, work_dir: str,
                   databases: str = cdc.DEFAULT_DATABASES, tables: str = cdc.DEFAULT_TABLES,
                   mode: str = "initial", start_file: str = "mysql-bin.000004", start_pos: int = 4,
                   connection: Connection | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Starts change capture as a stream landing rows under ``work_dir``.

    In ``initial`` mode the listed tables' snapshot rows are landed first (once;
    a restart finds them in place), then every change after its table's
    snapshot position. In ``latest`` mode only changes after the start
    position are landed. Copies of a change are removed however late they come
    (``LandedChanges``). The trigger defaults to every 3 seconds, which is also
    how often progress is checkpointed.
    """
    check_mode(mode)
    listed = snapshot.where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
    if mode == "initial" and _read_or_none(spark, f"{work_dir}/snapshot") is None:
        cdc.with_envelope(cdc.snapshot_rows(listed)).write.mode("overwrite").parquet(f"{work_dir}/snapshot")

    changes = cdc.change_rows(feed_stream).where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
    if mode == "initial":
        changes = cdc.changes_after_snapshot(changes, listed)
    else:
        changes = changes.where(cdc.after_position(F.col("file"), F.col("pos"), F.lit(start_file),
                                                   F.lit(start_pos)))
    return sinks.start(changes, f"{work_dir}/checkpoint", sink=LandedChanges(f"{work_dir}/log"),
                       output_mode="append", trigger=trigger or {"processingTime": "3 seconds"})


def captured_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rows a capture stream has landed: snapshot rows, then log rows."""
    parts = [p for p in (_read_or_none(spark, f"{work_dir}/snapshot"), _read_or_none(spark, f"{work_dir}/log"))
             if p is not None]
    if not parts:
        return spark.createDataFrame([], "db string, tbl string, pk long, op string, file string, pos long, "
                                         "row int, before string, after string, envelope string")
    out = parts[0].select(*ENVELOPE_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*ENVELOPE_COLUMNS))
    return out


def current_state_stream(spark: SparkSession, snapshot: DataFrame, feed_stream: DataFrame, work_dir: str,
                         databases: str = cdc.ALL_DATABASES, tables: str = cdc.ALL_TABLES,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keeps the newest change per (db, tbl, pk) in the state store as changes stream in.

    Each key's state is the change with the greatest log position (file, pos,
    row) after its table's snapshot position; update mode lands every changed
    key in a changelog under ``work_dir`` exactly once. Taking the greatest
    position is order-free, so re-applied changes and any split of the feed into
    runs give the same state. ``current_state_of`` reads the table.
    """
    listed = snapshot.where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
    changes = cdc.change_rows(feed_stream).where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
    changes = cdc.changes_after_snapshot(changes, listed)
    newest = changes.groupBy("db", "tbl", "pk").agg(
        F.max(F.struct("file", "pos", "row", "op", "after")).alias("last"))
    return sinks.start(newest, f"{work_dir}/checkpoint", sink=sinks.changelog(f"{work_dir}/changes"),
                       output_mode="update", trigger=trigger or {"processingTime": "3 seconds"})


def current_state_of(spark: SparkSession, snapshot: DataFrame, work_dir: str, databases: str = cdc.ALL_DATABASES,
                     tables: str = cdc.ALL_TABLES) -> DataFrame:
    """The keyed current state: snapshot rows overlaid with the newest landed change
    per key; keys whose newest change is a delete are left out."""
    listed = snapshot.where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
    base = listed.select("db", "tbl", "pk", F.struct(
        F.col("snapshot_file").alias("file"), F.col("snapshot_pos").alias("pos"), F.lit(-1).alias("row"),
        F.lit("r").alias("op"), F.col("row_json").alias("after")).alias("last"))
    landed = _read_or_none(spark, f"{work_dir}/changes")
    rows = base if landed is None else base.unionByName(landed.select("db", "tbl", "pk", "last"))
    state = rows.groupBy("db", "tbl", "pk").agg(F.max("last").alias("last"))
    return state.where(F.col("last.op") != "d").select("db", "tbl", "pk", F.col("last.after").alias("row_json"))
