"""What captured rows looked like over time: versions, lost changes, and lookups as of a change.

All of it is a scan along each row's changes in log order, in which every change
sees the one before or after it. A row that changes all the time is scanned in
blocks (see ``rill.operators.neighbours``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.operators import cdc
from rill.operators.neighbours import with_earlier, with_later
from rill.operators.prefix import ROWS_PER_BLOCK
from rill.operators.running import running_aggregate

ROW_KEY = ["db", "tbl", "pk"]
EVENT_COLUMNS = [*ROW_KEY, "op", "file", "pos", "row", "commit_ms", "before", "after"]
LOG_ORDER = ["log_pos", "row"]


def captured_events(snapshot: DataFrame, feed: DataFrame, databases: str = cdc.ALL_DATABASES,
                    tables: str = cdc.ALL_TABLES) -> DataFrame:
    """Snapshot rows ('r', before every change at their position) and the later changes, copies removed."""
    listed = snapshot.where(cdc.table_matches(F.col("db"), F.col("tbl"), databases, tables))
    changes = cdc.changes_after_snapshot(cdc.filter_tables(cdc.parse_feed(feed), databases, tables), listed)
    first = cdc.snapshot_rows(listed).withColumn("row", F.lit(-1)).withColumn("commit_ms", F.lit(None).cast("long"))
    return first.select(*EVENT_COLUMNS).unionByName(changes.select(*EVENT_COLUMNS))


def with_log_position(events: DataFrame) -> DataFrame:
    """Adds ``log_pos``, a number that grows along the log: the file's place among all files, then the position.

    The window over files has one row per log file.
    """
    files = events.select("file").distinct().select(
        "file", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("file")).cast("long").alias("file_no"))
    return events.join(files, "file").withColumn("log_pos", F.shiftleft("file_no", 40) + F.col("pos")).drop("file_no")


def row_versions(events: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every version of each row with the time span in which it was valid.

    events: ``EVENT_COLUMNS`` with one row per change. Versions count from 1 and
    never start again, also when a deleted row comes back. ``valid_from`` is null
    for a snapshot row, ``valid_to`` for the current version.
    """
    placed = with_log_position(events)
    begins = F.when(F.col("op") != "d", 1)
    keyed = placed.withColumn("key", F.to_json(F.struct(*ROW_KEY)))
    numbered = running_aggregate(keyed, "key", begins, "count", "version", order_col="log_pos",
                                 tie_break=[F.col("row")], rows_per_block=rows_per_block)
    followed = with_later(numbered, ["key"], LOG_ORDER, ["commit_ms"], "next", rows_per_block)
    return followed.where("op <> 'd'").select(
        *ROW_KEY, "version", F.col("after").alias("row_json"), F.col("commit_ms").alias("valid_from"),
        F.col("next.commit_ms").alias("valid_to"), F.col("next").isNull().alias("is_current"))


class RowHistory:
    """A table of row versions that later runs extend.

    ``changes/run=N`` holds the changes that run N was the first to see, and
    ``versions/run=N`` the versions of the rows they belong to; the newest run
    that has a row counts. A run without new changes writes none. A change that
    arrives late takes its place in the log.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work_dir = spark, work_dir

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.work_dir}/{name}")
        except AnalysisException:
            return None

    def run(self, snapshot: DataFrame, feed: DataFrame, databases: str = cdc.ALL_DATABASES,
            tables: str = cdc.ALL_TABLES, rows_per_block: int = ROWS_PER_BLOCK) -> int:
        """Applies what is new in the snapshot and the feed; returns the number of new changes.

        A run that failed midway is redone by calling again.
        """
        events, done, versions = captured_events(snapshot, feed, databases, tables), self._read("changes"), self._read(
            "versions")
        last = versions.agg(F.max("run")).head()[0] if versions is not None else None
        run = 0 if last is None else last + 1
        if done is not None:
            done = done.where(F.col("run") < run).select(*EVENT_COLUMNS)
            place = [*ROW_KEY, "file", "pos", "row"]
            same = [events[c].eqNullSafe(done[c]) for c in place]
            events = events.join(done.select(*place), same, "left_anti")
        events.write.mode("overwrite").parquet(f"{self.work_dir}/changes/run={run}")
        new = self.spark.read.schema(events.schema).parquet(f"{self.work_dir}/changes/run={run}")
        found = new.count()
        if found:
            touched = new.select(*ROW_KEY).distinct()
            same = lambda rows: [rows[c].eqNullSafe(touched[c]) for c in ROW_KEY]
            every = new if done is None else new.unionByName(done.join(touched, same(done), "left_semi"))
            row_versions(every, rows_per_block).write.mode("overwrite").parquet(f"{self.work_dir}/versions/run={run}")
        return found

    def versions(self) -> DataFrame:
        """The table: one row per version of each row."""
        rows = self._read("versions")
        newest = rows.groupBy(*ROW_KEY).agg(F.max("run").alias("newest"))
        same = [rows[c].eqNullSafe(newest[c]) for c in ROW_KEY]
        return rows.join(newest, [*same, rows["run"] == newest["newest"]], "left_semi").drop("run")


def canonical(image: Column) -> Column:
    """A JSON text with its fields in one order and without optional spaces, so that equal values are equal texts."""
    return F.to_json(F.parse_json(image))


def lost_changes(events: DataFrame, snapshot: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Changes whose ``before`` image is not what the captured row looked like: something in between is missing.

    Tables without snapshot rows are left out, as their rows may be older than the feed.
    """
    known = events.join(snapshot.select("db", "tbl").distinct(), ["db", "tbl"], "left_semi")
    keyed = with_log_position(known).withColumn("key", F.to_json(F.struct(*ROW_KEY)))
    seen = with_earlier(keyed, ["key"], LOG_ORDER, ["op", "after"], "last", rows_per_block=rows_per_block)
    expected = F.when(F.col("last.op") != "d", F.col("last.after"))
    compared = seen.where("op <> 'r'").withColumn("expected", expected)
    kind = F.when(F.col("expected").isNull() & F.col("before").isNotNull(), "missing_row").when(
        F.col("expected").isNotNull() & F.col("before").isNull(), "unexpected_row").when(
        canonical(F.col("expected")) != canonical(F.col("before")), "different")
    return compared.withColumn("kind", kind).where("kind is not null").select(
        *ROW_KEY, "file", "pos", "row", "kind", "expected", F.col("before").alias("found"))


def orders_with_account(accounts: DataFrame, orders: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each new order with its account as it stood just before the order in the log.

    accounts: the account table's events, snapshot rows included; orders: changes
    that create an order. Both share one scan keyed by account id, in which an
    order looks back to the newest account event.
    """
    field = lambda name, kind: F.get_json_object("after", f"$.{name}").try_cast(kind)
    place, state = ["file", "pos", "row"], ["account_exists", "tier", "balance_cents"]
    known = accounts.where("pk is not null").select(
        *place, F.col("pk").alias("account_id"), (F.col("op") != "d").alias("account_exists"),
        F.when(F.col("op") != "d", field("tier", "string")).alias("tier"),
        F.when(F.col("op") != "d", field("balance_cents", "long")).alias("balance_cents"))
    placed = orders.select(*place, field("account_id", "long").alias("account_id"), F.col("pk").alias("order_id"),
                           F.col("commit_ms").alias("ordered_ms"), field("total_cents", "long").alias("total_cents"),
                           F.lit(True).alias("is_order"))
    rows = with_log_position(known.unionByName(placed, allowMissingColumns=True))
    seen = with_earlier(rows, ["account_id"], LOG_ORDER, state, "account", F.col("is_order").isNull(), rows_per_block)
    return seen.where("is_order").select(
        *place, "order_id", "ordered_ms", "account_id", "total_cents",
        F.coalesce("account.account_exists", F.lit(False)).alias("account_exists"), "account.tier",
        "account.balance_cents")
