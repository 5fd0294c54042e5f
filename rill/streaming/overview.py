"""An overview of accounts with their tags and orders, kept up to date from captured changes.

The join is maintained by differences, in three streams that hand over tables:

1. ``changes``: of every row that a micro-batch touches, the newest change. Rows
   that change all the time are reduced here, before any shuffle by row.
2. ``differences``: a row's last known account and values are kept. A newer
   change takes the old contribution from the account it belonged to and gives the
   new one to the account it belongs to now. Contributions are summed up by account
   and value, so an account with very many orders receives one row for them per
   micro-batch.
3. ``accounts``: how often an account has each profile and tag, and its orders, are
   sums of differences. Each difference is added once, and the new overview row is
   landed.

What the last two know is kept in tables (``rill.streaming.totals``), so that all rows
of a micro-batch are compared by one join and not by a function call for each.
Each stream writes only what its micro-batch holds, however large the tables are.
The order of changes and any repeats don't matter: only newer positions count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import cdc
from rill.session import fresh_dir
from rill.streaming import sinks
from rill.streaming.sources import NEVER_TOO_OLD
from rill.streaming.totals import Totals

TABLES = "shop.account,shop.account_tag,shop.orders"
_IMAGE = "name string, tier string, account_id string, tag string, total_cents string"
_CHANGE = "tbl string, pk long, file string, pos long, `row` int, account string, `values` string, cents long"
_DIFFERENCE = "account string, tbl string, `values` string, n long, cents long"
_OVERVIEW = "account string, found boolean, name string, tier string, tags array<string>, orders long, cents long"
_ROW, _VALUE = ["tbl", "pk"], ["account", "tbl", "values"]


def newest_changes(rows: DataFrame) -> DataFrame:
    """The newest change of each row, with the account it belongs to then; none for a deleted row."""
    newest = rows.groupBy("tbl", "pk").agg(F.max(F.struct("file", "pos", "row", "op", "after")).alias("last"))
    image = F.from_json(F.when(F.col("last.op") != "d", F.col("last.after")), _IMAGE)
    read = newest.withColumn("image", image)
    profile = F.to_json(F.struct("image.name", "image.tier"), {"ignoreNullFields": "false"})
    own = F.when(F.col("last.op") != "d", F.col("pk"))
    owner = F.when(F.col("tbl") == "account", own).otherwise(F.col("image.account_id").try_cast("long"))
    return read.select("tbl", "pk", "last.file", "last.pos", "last.row", owner.cast("string").alias("account"),
                       F.when(F.col("tbl") == "account", profile).otherwise(F.col("image.tag")).alias("values"),
                       F.coalesce(F.col("image.total_cents").try_cast("long"), F.lit(0)).alias("cents"))


def differences(newest: DataFrame, known: DataFrame | None) -> DataFrame:
    """What the newest changes take from accounts and give to others, summed up by account and value.

    newest, known: the ``last`` change of each row in a micro-batch, and before it.
    """
    rows = newest.select(*_ROW, F.col("last").alias("new"), F.lit(None).cast(newest.schema["last"].dataType).alias("old"))
    if known is not None:
        rows = rows.unionByName(known.select(*_ROW, F.col("last").alias("old")), allowMissingColumns=True)
    both = rows.groupBy(*_ROW).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    position = lambda last: F.struct(*[F.col(f"{last}.{part}") for part in ("file", "pos", "row")])
    newer = both.where(F.col("old").isNull() | (position("new") > position("old")))
    sides = F.array(F.struct(F.lit(-1).alias("n"), F.col("old").alias("of")), F.struct(F.lit(1).alias("n"), F.col("new").alias("of")))
    each = newer.select("tbl", F.explode(sides).alias("side")).select("tbl", "side.n", "side.of.*")
    return each.where(F.col("account").isNotNull()).groupBy(*_VALUE).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("cents")).alias("cents"))


def not_added(found: DataFrame, known: DataFrame | None) -> DataFrame:
    """The differences that ``known`` sums don't hold yet, summed up, with the last micro-batch that they are from."""
    once = found.groupBy(*_VALUE, "batch_id").agg(F.max(F.struct("n", "cents")).alias("d"))
    if known is not None:
        same = [once[name].eqNullSafe(known[name]) for name in _VALUE]
        once = once.join(known, [*same, once["batch_id"] <= known["upto"]], "left_anti")
    return once.groupBy(*_VALUE).agg(F.sum("d.n").alias("n"), F.sum("d.cents").alias("cents"), F.max("batch_id").alias("upto"))


def overview_rows(sums: DataFrame) -> DataFrame:
    """One row per account from the sums of its differences: what it has now is there more often than it was taken."""
    of = lambda tbl, value: F.when((F.col("tbl") == tbl) & (F.col("n") > 0), F.col(value))
    profile = F.from_json("profile", "name string, tier string")
    whole = sums.groupBy(*_VALUE).agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
    return whole.groupBy("account").agg(
        F.max(of("account", "values")).alias("profile"), F.array_sort(F.collect_list(of("account_tag", "values"))).alias("tags"),
        F.coalesce(F.sum(of("orders", "n")), F.lit(0)).alias("orders"),
        F.coalesce(F.sum(of("orders", "cents")), F.lit(0)).alias("cents")).select(
        "account", F.col("profile").isNotNull().alias("found"), profile["name"].alias("name"), profile["tier"].alias("tier"),
        "tags", "orders", "cents")


class AccountOverview:
    """The three streams and their tables below ``work_dir``; all of them resume from their checkpoints."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work_dir = spark, work_dir

    def _stream(self, name: str, schema: str) -> DataFrame:
        """A table that another stream lands; a micro-batch that is written again replaces its files."""
        path = f"{self.work_dir}/{name}"
        try:
            self.spark.read.parquet(path)
        except AnalysisException:
            self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/batch_id=-1")
        return (self.spark.readStream.schema(f"{schema}, batch_id int").option("maxFileAge", NEVER_TOO_OLD)
                .option("ignoreMissingFiles", "true").parquet(path))

    def _land_changes(self, batch: DataFrame, batch_id: int) -> None:
        sinks.changelog(f"{self.work_dir}/changes")(newest_changes(batch), batch_id)

    def _land_differences(self, batch: DataFrame, batch_id: int) -> None:
        last = F.max(F.struct("file", "pos", "row", "account", "values", "cents")).alias("last")
        rows = Totals(batch.sparkSession, f"{self.work_dir}/rows", _ROW, [F.max("last").alias("last")])
        newest = batch.groupBy(*_ROW).agg(last).persist()
        try:
            found = differences(newest, rows.before(batch_id, newest))
            sinks.changelog(f"{self.work_dir}/differences")(found, batch_id)
            rows.add(batch_id, newest)
        finally:
            newest.unpersist()

    def _land_accounts(self, batch: DataFrame, batch_id: int) -> None:
        sums = Totals(batch.sparkSession, f"{self.work_dir}/sums", _VALUE, [
            F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.max("upto").alias("upto")])
        known = sums.before(batch_id, batch, ["account"])
        added = not_added(batch, known).persist()
        try:
            overview = overview_rows(added if known is None else added.unionByName(known))
            sinks.changelog(f"{self.work_dir}/accounts")(overview, batch_id)
            sums.add(batch_id, added)
        finally:
            added.unpersist()

    def run(self, snapshot: DataFrame, snapshot_stream: DataFrame, feed_stream: DataFrame,
            trigger: dict | None = None) -> None:
        """Processes what is available and stops.

        snapshot: the table snapshot, for its log positions; it is also read as a
        stream, so that its rows enter once.
        """
        known = cdc.snapshot_rows(snapshot_stream).withColumn("row", F.lit(-1)).select(*cdc.CHANGE_COLUMNS)
        later = cdc.changes_after_snapshot(cdc.change_rows(feed_stream), snapshot).select(*cdc.CHANGE_COLUMNS)
        rows = cdc.filter_tables(known.unionByName(later), "shop", TABLES)
        self._run("changes", rows, self._land_changes, trigger)
        self._run("differences", self._stream("changes", _CHANGE), self._land_differences, trigger)
        self._run("accounts", self._stream("differences", _DIFFERENCE), self._land_accounts, trigger)

    def _run(self, name: str, stream: DataFrame, land: Callable[[DataFrame, int], None], trigger: dict | None) -> None:
        sinks.run_to_end(sinks.start(stream, f"{self.work_dir}/checkpoint/{name}", land, "append", trigger))

    def table(self) -> DataFrame:
        """The overview as a table of its own, with one row per account."""
        self._stream("accounts", _OVERVIEW)
        newest = sinks.latest_per_key(self.spark, f"{self.work_dir}/accounts", ["account"]).where("found")
        rows = newest.select(
            F.col("account").cast("long").alias("account_id"), "name", "tier",
            "tags", F.col("orders").alias("n_orders"), F.col("cents").alias("total_cents"))
        path = fresh_dir(self.spark, "account-overview")
        rows.write.parquet(path)
        return self.spark.read.parquet(path)
