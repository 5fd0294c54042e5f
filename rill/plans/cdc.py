"""Change-capture jobs over a change feed and a table snapshot.

The feed (``change_feed``) stands in for the database log and the snapshot
(``table_snapshot``) for the consistent read taken at capture start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill import schemas
from rill.operators import cdc, history
from rill.session import fresh_dir, stored
from rill.sources import tables
from rill.streaming import sinks
from rill.streaming.capture import (CaptureJob, Connection, captured_rows, capture_stream, check_mode,
                                   current_state_of, current_state_stream)
from rill.streaming.overview import AccountOverview
from rill.streaming.sources import table_stream


def cdc_parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change envelopes as typed change rows, one per log position."""
    return cdc.parse_feed(tables.change_feed(spark, data_dir))


# Parsed, valid envelopes in DuckDB, with the first copy of each change.
_CHANGES_SQL = """
parsed AS (
  SELECT "offset",
         json_extract_string(value, '$.source.db') AS db, json_extract_string(value, '$.source.table') AS tbl,
         json_extract_string(value, '$.op') AS op, json_extract_string(value, '$.source.file') AS file,
         CAST(json_extract(value, '$.source.pos') AS BIGINT) AS pos,
         CAST(json_extract(value, '$.source.row') AS INTEGER) AS "row",
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         CAST(json_extract(value, '$.source.ts_ms') AS BIGINT) AS commit_ms,
         CASE WHEN json_type(value, '$.before') IN ('NULL') OR json_type(value, '$.before') IS NULL THEN NULL
              ELSE CAST(json_extract(value, '$.before') AS VARCHAR) END AS before,
         CASE WHEN json_type(value, '$.after') IN ('NULL') OR json_type(value, '$.after') IS NULL THEN NULL
              ELSE CAST(json_extract(value, '$.after') AS VARCHAR) END AS after
  FROM change_feed
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), changes AS (
  SELECT * EXCLUDE (rn), CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT) AS pk
  FROM (SELECT *, row_number() OVER (PARTITION BY db, tbl, file, pos, "row" ORDER BY "offset") AS rn
        FROM parsed
        WHERE op IN ('c', 'u', 'd') AND db IS NOT NULL AND tbl IS NOT NULL AND file IS NOT NULL
          AND pos IS NOT NULL AND "row" IS NOT NULL)
  WHERE rn = 1
)"""

CDC_PARSE_FEED_SQL = "WITH " + _CHANGES_SQL + """
SELECT db, tbl, op, file, pos, "row", pk, ts_ms, commit_ms, before, after FROM changes
"""


def cdc_bad_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed messages that cannot be used, with offset, raw value and reason."""
    return cdc.bad_envelopes(tables.change_feed(spark, data_dir))


CDC_BAD_ENVELOPES_SQL = """
SELECT "offset", value, reason FROM (
  SELECT "offset", value,
         CASE WHEN NOT json_valid(value) THEN 'invalid_json'
              WHEN json_type(value) <> 'OBJECT' THEN 'invalid_json'
              WHEN coalesce(json_extract_string(value, '$.op') IN ('c', 'u', 'd'), false)
                   AND json_extract_string(value, '$.source.db') IS NOT NULL
                   AND json_extract_string(value, '$.source.table') IS NOT NULL
                   AND json_extract_string(value, '$.source.file') IS NOT NULL
                   AND json_extract_string(value, '$.source.pos') IS NOT NULL
                   AND json_extract_string(value, '$.source.row') IS NOT NULL THEN NULL
              ELSE 'invalid_change' END AS reason
  FROM change_feed WHERE value IS NOT NULL
) WHERE reason IS NOT NULL
"""


def cdc_table_filter(spark: SparkSession, data_dir: str, databases: str = "shop",
                     tables_list: str = "shop.account,shop.orders") -> DataFrame:
    """Changes of the listed databases and tables (comma-separated whole-name patterns)."""
    parsed = cdc.parse_feed(tables.change_feed(spark, data_dir))
    return cdc.filter_tables(parsed, databases, tables_list).select("db", "tbl", "op", "file", "pos", "row", "pk")


CDC_TABLE_FILTER_SQL = "WITH " + _CHANGES_SQL + """
SELECT db, tbl, op, file, pos, "row", pk FROM changes
WHERE regexp_full_match(db, 'shop') AND (regexp_full_match(db || '.' || tbl, 'shop.account')
                                          OR regexp_full_match(db || '.' || tbl, 'shop.orders'))
"""


def cdc_initial_start(spark: SparkSession, data_dir: str, databases: str = cdc.DEFAULT_DATABASES,
                      tables_list: str = cdc.DEFAULT_TABLES) -> DataFrame:
    """Snapshot rows of the listed tables, then their changes after the snapshot position."""
    return cdc.initial_start(tables.table_snapshot(spark, data_dir), tables.change_feed(spark, data_dir),
                             databases, tables_list)


_INITIAL_SQL = """
listed AS (
  SELECT * FROM table_snapshot
  WHERE regexp_full_match(db, '{db}') AND ({tables})
), positions AS (
  SELECT db, tbl, min(snapshot_file) AS sf, min(snapshot_pos) AS sp FROM listed GROUP BY db, tbl
), initial AS (
  SELECT db, tbl, pk, 'r' AS op, snapshot_file AS file, snapshot_pos AS pos, 0 AS "row", NULL AS before,
         row_json AS after
  FROM listed
  UNION ALL
  SELECT c.db, c.tbl, c.pk, c.op, c.file, c.pos, c."row", c.before, c.after
  FROM changes c JOIN positions p ON c.db = p.db AND c.tbl = p.tbl
  WHERE c.file > p.sf OR (c.file = p.sf AND c.pos > p.sp)
)"""


def _tables_predicate(names: list[str]) -> str:
    return " OR ".join(f"regexp_full_match(db || '.' || tbl, '{n}')" for n in names)


CDC_INITIAL_START_SQL = "WITH " + _CHANGES_SQL + "," + _INITIAL_SQL.format(
    db="shop", tables=_tables_predicate(["shop.account", "shop.account_tag"])) + "\nSELECT * FROM initial"


def cdc_latest_start(spark: SparkSession, data_dir: str, start_file: str = "mysql-bin.000004",
                     start_pos: int = 4, databases: str = cdc.DEFAULT_DATABASES,
                     tables_list: str = cdc.DEFAULT_TABLES) -> DataFrame:
    """Only the listed tables' changes after the start position; no snapshot."""
    return cdc.latest_start(tables.change_feed(spark, data_dir), start_file, start_pos, databases, tables_list)


CDC_LATEST_START_SQL = "WITH " + _CHANGES_SQL + """
SELECT db, tbl, pk, op, file, pos, "row", before, after FROM changes
WHERE regexp_full_match(db, 'shop')
  AND (regexp_full_match(db || '.' || tbl, 'shop.account') OR regexp_full_match(db || '.' || tbl, 'shop.account_tag'))
  AND (file > 'mysql-bin.000004' OR (file = 'mysql-bin.000004' AND pos > 4))
"""


def cdc_current_state(spark: SparkSession, data_dir: str, databases: str = cdc.ALL_DATABASES,
                      tables_list: str = cdc.ALL_TABLES) -> DataFrame:
    """Snapshot plus later changes applied: the current row per (db, tbl, pk)."""
    return cdc.current_state(tables.table_snapshot(spark, data_dir), tables.change_feed(spark, data_dir),
                             databases, tables_list)


CDC_CURRENT_STATE_SQL = "WITH " + _CHANGES_SQL + "," + _INITIAL_SQL.format(
    db="shop|shop_staging", tables=_tables_predicate([r"shop\..*", r"shop_staging\..*"])) + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY db, tbl, pk
                               ORDER BY file DESC, pos DESC, CASE WHEN op = 'r' THEN -1 ELSE "row" END DESC) AS rn
  FROM initial
)
SELECT db, tbl, pk, after AS row_json FROM ordered WHERE rn = 1 AND op <> 'd'
"""


def cdc_server_time(spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Snapshot datetimes read as instants in the database server's zone."""
    return cdc.server_time(tables.table_snapshot(spark, data_dir), zone)


CDC_SERVER_TIME_SQL = """
SELECT db, tbl, pk,
       strptime(json_extract_string(row_json, '$.updated_at'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS updated_at,
       strptime(json_extract_string(row_json, '$.created_at'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS created_at
FROM table_snapshot
"""

# Columns holding JSON text, compared as JSON values.
JSON_COLUMNS = ("before", "after", "row_json", "expected", "found")


# ------------------------------------------------------------ capture jobs

def cdc_add_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   first_tables: str = cdc.DEFAULT_TABLES,
                   later_tables: str = "shop.account,shop.account_tag,shop.orders",
                   databases: str = cdc.DEFAULT_DATABASES, stop_offset: int | None = None) -> DataFrame:
    """Capture restarted with a longer table list.

    The first run captures ``first_tables`` in initial mode and stops at
    ``stop_offset`` (by default the middle of the feed); the restart, from the
    same checkpoint, captures ``later_tables``: the new tables get their own
    snapshot and back-filled changes, the others resume where they stopped.
    Returns the union of both runs' rows.
    """
    work = work_dir or fresh_dir(spark, "cdc-add-tables")
    snapshot = tables.table_snapshot(spark, data_dir)
    feed = tables.change_feed(spark, data_dir)
    if stop_offset is None:
        stop_offset = feed.agg(F.percentile_approx("offset", 0.5)).first()[0]
    job = CaptureJob(spark, work)
    job.run(snapshot, feed, databases, first_tables, "initial", stop_offset=stop_offset)
    job.run(snapshot, feed, databases, later_tables, "initial")
    return job.output().select(*cdc.CHANGE_COLUMNS)


CDC_ADD_TABLES_SQL = "WITH " + _CHANGES_SQL + "," + _INITIAL_SQL.format(
    db="shop", tables=_tables_predicate(["shop.account", "shop.account_tag", "shop.orders"])) + \
    "\nSELECT * FROM initial"


def change_capture_feed(spark: SparkSession, data_dir: str, host: str | None = None, port: int | None = None,
                        login: str | None = None, databases: str = cdc.DEFAULT_DATABASES,
                        tables_list: str = cdc.DEFAULT_TABLES, mode: str = "initial",
                        work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The change-capture stream: listed tables' snapshot and log as JSON envelopes.

    ``mode`` is 'initial' (snapshot, then later changes) or 'latest' (changes
    after the start position only). The feed is read as a stream and the run
    is bounded by default; pass ``trigger={"processingTime": "3 seconds"}``
    to keep it running with a checkpoint every 3 seconds.
    """
    check_mode(mode)
    work = work_dir or fresh_dir(spark, "change-capture")
    feed_stream = table_stream(spark, data_dir, "change_feed", schemas.FEED)
    query = capture_stream(spark, tables.table_snapshot(spark, data_dir), feed_stream, work, databases,
                           tables_list, mode, connection=Connection(host, port, login),
                           trigger=trigger or {"availableNow": True})
    if trigger is None or trigger.get("availableNow"):
        sinks.run_to_end(query)
    return captured_rows(spark, work)


def cdc_apply_stream(spark: SparkSession, data_dir: str, databases: str = cdc.ALL_DATABASES,
                     tables_list: str = cdc.ALL_TABLES, work_dir: str | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """The keyed current state kept up to date by a stream of changes: the
    newest change per key lives in the state store and lands in a changelog;
    the state is the snapshot overlaid with it. A rerun with the same
    ``work_dir`` resumes from the checkpoint."""
    work = work_dir or fresh_dir(spark, "cdc-apply")
    snapshot = tables.table_snapshot(spark, data_dir)
    query = current_state_stream(spark, snapshot, table_stream(spark, data_dir, "change_feed", schemas.FEED), work,
                                 databases, tables_list, trigger=trigger or {"availableNow": True})
    if trigger is None or trigger.get("availableNow"):
        sinks.run_to_end(query)
    return current_state_of(spark, snapshot, work, databases, tables_list)


CDC_APPLY_STREAM_SQL = CDC_CURRENT_STATE_SQL


# ----------------------------------------------------------------- over time

def cdc_row_history(spark: SparkSession, data_dir: str, databases: str = cdc.ALL_DATABASES,
                    tables_list: str = cdc.ALL_TABLES, work_dir: str | None = None, **sizing) -> DataFrame:
    """Every version of each captured row with the time span in which it was valid.

    The versions are kept as a table in ``work_dir``; a later run applies only
    changes that are new.
    """
    table = history.RowHistory(spark, work_dir or fresh_dir(spark, "row-history"))
    table.run(tables.table_snapshot(spark, data_dir), tables.change_feed(spark, data_dir), databases, tables_list,
              **sizing)
    return table.versions()


# Snapshot rows and all later changes of every captured table, with commit times; a table without snapshot rows has
# all its changes.
_EVENTS_SQL = """
positions AS (
  SELECT db, tbl, min(snapshot_file) AS sf, min(snapshot_pos) AS sp FROM table_snapshot GROUP BY db, tbl
), events AS (
  SELECT db, tbl, pk, 'r' AS op, snapshot_file AS file, snapshot_pos AS pos, -1 AS "row", NULL AS commit_ms,
         NULL AS before, row_json AS after
  FROM table_snapshot
  UNION ALL
  SELECT c.db, c.tbl, c.pk, c.op, c.file, c.pos, c."row", c.commit_ms, c.before, c.after
  FROM changes c LEFT JOIN positions p ON c.db = p.db AND c.tbl = p.tbl
  WHERE c.db IN ('shop', 'shop_staging') AND (p.sf IS NULL OR c.file > p.sf OR (c.file = p.sf AND c.pos > p.sp))
)"""

CDC_ROW_HISTORY_SQL = "WITH " + _CHANGES_SQL + "," + _EVENTS_SQL + """
SELECT db, tbl, pk, version, after AS row_json, commit_ms AS valid_from, valid_to, is_current FROM (
  SELECT *, count(*) FILTER (op <> 'd') OVER w AS version, lead(commit_ms) OVER w AS valid_to,
         lead(op) OVER w IS NULL AS is_current
  FROM events WINDOW w AS (PARTITION BY db, tbl, pk ORDER BY file, pos, "row")
) WHERE op <> 'd'
"""


def cdc_gap_audit(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Changes whose before image shows that the feed lost a change of that row."""
    snapshot = tables.table_snapshot(spark, data_dir)
    events = stored(history.captured_events(snapshot, tables.change_feed(spark, data_dir), ".*", ".*"), "gap-audit")
    return history.lost_changes(events, snapshot, **sizing)


CDC_GAP_AUDIT_SQL = "WITH " + _CHANGES_SQL + "," + _EVENTS_SQL + """,
seen AS (
  SELECT *, lag(CASE WHEN op <> 'd' THEN after END) OVER (PARTITION BY db, tbl, pk ORDER BY file, pos, "row") AS expected
  FROM events WHERE (db, tbl) IN (SELECT (db, tbl) FROM positions)
), compared AS (
  SELECT *, CASE WHEN expected IS NULL AND before IS NOT NULL THEN 'missing_row'
                 WHEN expected IS NOT NULL AND before IS NULL THEN 'unexpected_row'
                 WHEN list_sort(list_transform(json_keys(expected), lambda k: k || json_extract(expected, '$."' || k || '"')::VARCHAR))
                      <> list_sort(list_transform(json_keys(before), lambda k: k || json_extract(before, '$."' || k || '"')::VARCHAR))
                 THEN 'different' END AS kind
  FROM seen WHERE op <> 'r'
)
SELECT db, tbl, pk, file, pos, "row", kind, expected, before AS found FROM compared WHERE kind IS NOT NULL
"""


def order_account_as_of(spark: SparkSession, data_dir: str, **sizing) -> DataFrame:
    """Every new order with its customer's tier and balance at the time of the order."""
    snapshot = tables.table_snapshot(spark, data_dir).where("db = 'shop' and tbl = 'account'")
    changes = stored(cdc.filter_tables(cdc.parse_feed(tables.change_feed(spark, data_dir)), "shop",
                                       "shop.account,shop.orders"), "orders-as-of")
    accounts = cdc.changes_after_snapshot(changes.where("tbl = 'account'"), snapshot)
    known = cdc.snapshot_rows(snapshot).withColumn("row", F.lit(-1)).select(*cdc.CHANGE_COLUMNS).unionByName(
        accounts.select(*cdc.CHANGE_COLUMNS))
    start = cdc.snapshot_positions(snapshot).withColumn("tbl", F.lit("orders"))
    orders = cdc.changes_after_positions(changes.where("tbl = 'orders' and op = 'c'"), start, others=True)
    return history.orders_with_account(known, orders, **sizing)


ORDER_ACCOUNT_AS_OF_SQL = "WITH " + _CHANGES_SQL + "," + _EVENTS_SQL + """,
accounts AS (
  SELECT *, lead(file) OVER w AS next_file, lead(pos) OVER w AS next_pos, lead("row") OVER w AS next_row
  FROM events WHERE db = 'shop' AND tbl = 'account' WINDOW w AS (PARTITION BY pk ORDER BY file, pos, "row")
), new_orders AS (
  SELECT c.*, CAST(json_extract_string(after, '$.account_id') AS BIGINT) AS account_id
  FROM changes c LEFT JOIN (SELECT * FROM positions WHERE db = 'shop' AND tbl = 'account') p ON true
  WHERE c.db = 'shop' AND c.tbl = 'orders' AND op = 'c' AND (sf IS NULL OR c.file > sf OR (c.file = sf AND c.pos > sp))
)
SELECT o.file, o.pos, o."row", o.pk AS order_id, o.commit_ms AS ordered_ms, o.account_id,
       CAST(json_extract_string(o.after, '$.total_cents') AS BIGINT) AS total_cents, coalesce(a.op <> 'd', false) AS account_exists,
       CASE WHEN a.op <> 'd' THEN json_extract_string(a.after, '$.tier') END AS tier,
       CASE WHEN a.op <> 'd' THEN CAST(json_extract_string(a.after, '$.balance_cents') AS BIGINT) END AS balance_cents
FROM new_orders o LEFT JOIN accounts a
  ON a.pk = o.account_id AND (a.file, a.pos, a."row") < (o.file, o.pos, o."row")
     AND (a.next_file IS NULL OR (a.next_file, a.next_pos, a.next_row) >= (o.file, o.pos, o."row"))
"""


def account_overview(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """One row per account with its tags and orders, kept up to date by a stream of changes.

    A later call with the same ``work_dir`` adds what has arrived since.
    """
    overview = AccountOverview(spark, work_dir or fresh_dir(spark, "overview"))
    overview.run(tables.table_snapshot(spark, data_dir),
                 table_stream(spark, data_dir, "table_snapshot", schemas.SNAPSHOT, max_files),
                 table_stream(spark, data_dir, "change_feed", schemas.FEED, max_files))
    return overview.table()


ACCOUNT_OVERVIEW_SQL = "WITH " + _CHANGES_SQL + "," + _EVENTS_SQL + """,
rows_now AS (
  SELECT tbl, pk, after FROM (
    SELECT *, row_number() OVER (PARTITION BY tbl, pk ORDER BY file DESC, pos DESC, "row" DESC) AS rn
    FROM events WHERE db = 'shop')
  WHERE rn = 1 AND op <> 'd'
), owned AS (
  SELECT tbl, CAST(json_extract_string(after, '$.account_id') AS BIGINT) AS account_id,
         json_extract_string(after, '$.tag') AS tag, CAST(json_extract_string(after, '$.total_cents') AS BIGINT) AS cents
  FROM rows_now WHERE tbl <> 'account'
)
SELECT a.pk AS account_id, any_value(json_extract_string(a.after, '$.name')) AS name,
       any_value(json_extract_string(a.after, '$.tier')) AS tier,
       coalesce(list_sort(list(DISTINCT o.tag) FILTER (o.tag IS NOT NULL AND o.tbl = 'account_tag')), []) AS tags,
       count(*) FILTER (o.tbl = 'orders') AS n_orders,
       CAST(coalesce(sum(o.cents) FILTER (o.tbl = 'orders'), 0) AS BIGINT) AS total_cents
FROM rows_now a LEFT JOIN owned o ON o.account_id = a.pk
WHERE a.tbl = 'account' AND a.pk IS NOT NULL GROUP BY a.pk
"""
