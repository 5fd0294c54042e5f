"""Change capture: reading change envelopes, routing them by table, handing
over from a snapshot to the log, and applying changes to a current state.

A change envelope is one JSON object with ``before`` and ``after`` row
images, ``op`` (c, u, d), ``ts_ms`` and ``source`` (db, table, file, pos,
row, ts_ms, ...). The log order is (file, pos, row); a change is identified
by (db, table, file, pos, row). Snapshot rows carry the log position
(snapshot_file, snapshot_pos) at which the table was read: they hold every
change before it and none after.

Everything is a DataFrame operation: envelopes are parsed with ``from_json``,
copies are removed with an aggregate (combined map-side), the per-table
snapshot positions are a small aggregate joined back, and the current state
is an arg-max over the log order per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_DDL = (
    "ARRAY<STRUCT<before: STRING, after: STRING, op: STRING, ts_ms: STRING, "
    "source: STRUCT<db: STRING, `table`: STRING, file: STRING, pos: BIGINT, `row`: INT, ts_ms: STRING>>>"
)

CHANGE_KEY = ["db", "tbl", "file", "pos", "row"]
CHANGE_COLUMNS = ["db", "tbl", "pk", "op", "file", "pos", "row", "before", "after"]

DEFAULT_DATABASES = "shop"
DEFAULT_TABLES = "shop.account,shop.account_tag"
ALL_DATABASES = "shop,shop_staging"
ALL_TABLES = r"shop\..*,shop_staging\..*"


def _envelopes(value: Column) -> Column:
    """The objects a value holds, read as the elements of an array, so that text around an object makes it invalid."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), ENVELOPE_DDL)


def checked_envelopes(feed: DataFrame) -> DataFrame:
    """Non-null envelopes, parsed, with ``valid`` telling whether they can be used.

    Valid means: a JSON object with op c, u or d and with source db, table,
    file, pos and row present.
    """
    # Exploding the one result keeps later filters above the parse, which then runs once per message.
    parsed = feed.where(F.col("value").isNotNull()).select(
        "offset", "value", F.explode(F.array(_envelopes(F.col("value")))).alias("found"))
    parsed = parsed.select("offset", "value", F.when(F.size("found") == 1, F.get("found", F.lit(0))).alias("e"))
    e = F.col("e")
    valid = (
        e.isNotNull() & e["op"].isin("c", "u", "d")
        & e["source"]["db"].isNotNull() & e["source"]["table"].isNotNull() & e["source"]["file"].isNotNull()
        & e["source"]["pos"].isNotNull() & e["source"]["row"].isNotNull()
    )
    return parsed.select("offset", "value", "e", F.coalesce(valid, F.lit(False)).alias("valid"))


def bad_envelopes(feed: DataFrame) -> DataFrame:
    """The quarantine: non-null envelopes that cannot be used, with the raw value.

    ``invalid_json`` when the value is not a JSON object (cut short, an array,
    a scalar); ``invalid_change`` when it is an object whose op is not c, u or
    d or that lacks source db, table, file, pos or row.
    """
    checked = checked_envelopes(feed)
    reason = F.when(F.col("e").isNull(), F.lit("invalid_json")).otherwise(
        F.lit("invalid_change"))
    return checked.where(~F.col("valid")).select("offset", "value", reason.alias("reason"))


def change_rows(feed: DataFrame) -> DataFrame:
    """Valid envelopes as typed change rows, one per message (copies not removed)."""
    checked = checked_envelopes(feed).where("valid")
    e = F.col("e")
    image = F.when(e["op"] == "d", e["before"]).otherwise(e["after"])
    return checked.select(
        "offset",
        e["source"]["db"].alias("db"), e["source"]["table"].alias("tbl"), e["op"].alias("op"),
        e["source"]["file"].alias("file"), e["source"]["pos"].alias("pos"), e["source"]["row"].alias("row"),
        F.get_json_object(image, "$.id").try_cast("long").alias("pk"),
        e["ts_ms"].try_cast("long").alias("ts_ms"), e["source"]["ts_ms"].try_cast("long").alias("commit_ms"),
        e["before"].alias("before"), e["after"].alias("after"),
    )


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change (db, tbl, file, pos, row): the copy with the smallest offset."""
    rest = [c for c in changes.columns if c not in CHANGE_KEY and c != "offset"]
    first = changes.groupBy(*CHANGE_KEY).agg(F.min(F.struct("offset", *rest)).alias("c"))
    return first.select(*CHANGE_KEY, F.col("c.offset").alias("offset"), *[F.col(f"c.{x}").alias(x) for x in rest])


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed, de-duplicated change rows of a change feed."""
    return unique_changes(change_rows(feed)).select(
        "db", "tbl", "op", "file", "pos", "row", "pk", "ts_ms", "commit_ms", "before", "after")


# ------------------------------------------------------------------ routing

def name_pattern(patterns: str) -> str:
    """A regular expression matching a whole name against any of a
    comma-separated list of patterns."""
    parts = [p for p in patterns.split(",") if p != ""]
    if not parts:
        return r"\A(?!)"
    return "|".join(rf"\A(?:{p})\z" for p in parts)


def table_matches(db: Column, tbl: Column, databases: str, tables: str) -> Column:
    """Whether a table passes the database and table pattern lists."""
    return db.rlike(name_pattern(databases)) & F.concat_ws(".", db, tbl).rlike(name_pattern(tables))


def filter_tables(changes: DataFrame, databases: str = DEFAULT_DATABASES,
                  tables: str = "shop.account,shop.orders") -> DataFrame:
    """Changes of the listed databases and tables only."""
    return changes.where(table_matches(F.col("db"), F.col("tbl"), databases, tables))


# --------------------------------------------------------- snapshot handover

def snapshot_positions(snapshot: DataFrame) -> DataFrame:
    """One row per captured table: the log position its snapshot was taken at."""
    first = F.min(F.struct("snapshot_file", "snapshot_pos")).alias("first")
    return snapshot.groupBy("db", "tbl").agg(first).select("db", "tbl", "first.*")


def after_position(file: Column, pos: Column, at_file: Column, at_pos: Column) -> Column:
    """Whether a log position (file, pos) lies strictly after (at_file, at_pos)."""
    return (file > at_file) | ((file == at_file) & (pos > at_pos))


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as 'r' change rows at their snapshot position (row 0)."""
    return snapshot.select(
        "db", "tbl", "pk", F.lit("r").alias("op"), F.col("snapshot_file").alias("file"),
        F.col("snapshot_pos").alias("pos"), F.lit(0).alias("row"),
        F.lit(None).cast("string").alias("before"), F.col("row_json").alias("after"))


def changes_after_positions(changes: DataFrame, positions: DataFrame, others: bool = False) -> DataFrame:
    """Changes strictly after their table's start position.

    ``positions`` has one row per table (db, tbl, snapshot_file, snapshot_pos);
    tables without a row give nothing, or all their changes with ``others``.
    It is tiny and joined by (db, tbl).
    """
    joined = changes.join(positions.select("db", "tbl", "snapshot_file", "snapshot_pos"), ["db", "tbl"],
                          "left" if others else "inner")
    later = after_position(F.col("file"), F.col("pos"), F.col("snapshot_file"), F.col("snapshot_pos"))
    return joined.where(F.col("snapshot_file").isNull() | later).drop("snapshot_file", "snapshot_pos")


def changes_after_snapshot(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Changes strictly after their table's snapshot position; a table that was empty then has all its changes."""
    return changes_after_positions(changes, snapshot_positions(snapshot), others=True)


def initial_start(snapshot: DataFrame, feed: DataFrame, databases: str = DEFAULT_DATABASES,
                  tables: str = DEFAULT_TABLES) -> DataFrame:
    """Default start: each listed table's snapshot rows, then its later changes."""
    listed_snapshot = snapshot.where(table_matches(F.col("db"), F.col("tbl"), databases, tables))
    changes = filter_tables(parse_feed(feed), databases, tables)
    later = changes_after_snapshot(changes, listed_snapshot)
    return snapshot_rows(listed_snapshot).select(*CHANGE_COLUMNS).unionByName(later.select(*CHANGE_COLUMNS))


def latest_start(feed: DataFrame, start_file: str = "mysql-bin.000004", start_pos: int = 4,
                 databases: str = DEFAULT_DATABASES, tables: str = DEFAULT_TABLES) -> DataFrame:
    """No snapshot: only the listed tables' changes strictly after the start position."""
    changes = filter_tables(parse_feed(feed), databases, tables)
    return changes.where(after_position(F.col("file"), F.col("pos"), F.lit(start_file), F.lit(start_pos))).select(
        *CHANGE_COLUMNS)


def current_state(snapshot: DataFrame, feed: DataFrame, databases: str = ALL_DATABASES,
                  tables: str = ALL_TABLES) -> DataFrame:
    """The keyed current state per table: snapshot rows with later changes applied.

    The last change per (db, tbl, pk) in log order wins; a delete removes the
    row. Snapshot rows sort before every change (row -1 at their position).
    Re-applying the same changes gives the same state.
    """
    listed_snapshot = snapshot.where(table_matches(F.col("db"), F.col("tbl"), databases, tables))
    changes = changes_after_snapshot(filter_tables(parse_feed(feed), databases, tables), listed_snapshot)
    events = snapshot_rows(listed_snapshot).withColumn("row", F.lit(-1)).select(*CHANGE_COLUMNS).unionByName(
        changes.select(*CHANGE_COLUMNS))
    last = events.groupBy("db", "tbl", "pk").agg(F.max(F.struct("file", "pos", "row", "op", "after")).alias("l"))
    return last.where(F.col("l.op") != "d").select("db", "tbl", "pk", F.col("l.after").alias("row_json"))


def server_time(snapshot: DataFrame, zone: str = "Asia/Shanghai",
                fields: tuple[str, ...] = ("updated_at", "created_at")) -> DataFrame:
    """Zone-less ``YYYY-MM-DD HH:MM:SS`` fields of the row images read as instants
    in the database server's zone. Missing fields and JSON nulls give null."""
    cols = [
        F.try_to_timestamp(F.concat(F.get_json_object("row_json", f"$.{f}"), F.lit(" " + zone)),
                           F.lit("yyyy-MM-dd HH:mm:ss VV")).alias(f)
        for f in fields
    ]
    return snapshot.select("db", "tbl", "pk", *cols)


def with_envelope(rows: DataFrame, ts_ms: Column | None = None) -> DataFrame:
    """Adds ``envelope``: each change as one JSON object with before, after, op,
    ts_ms and source (db, table, file, pos, row). Row images are embedded as
    JSON values, not strings."""
    env = F.struct(
        F.parse_json(F.col("before")).alias("before"), F.parse_json(F.col("after")).alias("after"),
        F.col("op").alias("op"), (ts_ms if ts_ms is not None else F.lit(None).cast("long")).alias("ts_ms"),
        F.struct(F.col("db").alias("db"), F.col("tbl").alias("table"), F.col("file").alias("file"),
                 F.col("pos").alias("pos"), F.col("row").alias("row")).alias("source"),
    )
    return rows.withColumn("envelope", F.to_json(env, {"ignoreNullFields": "false"}))
