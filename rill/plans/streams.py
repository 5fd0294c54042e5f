"""Streaming jobs, run as bounded streams over the tables.

Each job reads its table as a stream (the file source keeps its progress in
the checkpoint), keeps its state in the state store, and lands its output
exactly once. Run with the default trigger the stream processes what is
available and stops; run with ``trigger={"processingTime": "1 second"}`` it
keeps going. Rerunning with the same ``work_dir`` resumes from the checkpoint.
The returned DataFrame reads the landed result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill import schemas
from rill.functions.clicks import format_event
from rill.operators.prefix import ROWS_PER_BLOCK
from rill.session import fresh_dir
from rill.sinks.rolling import write_rolling_text
from rill.streaming import running as srunning
from rill.streaming import sinks
from rill.streaming import words as swords
from rill.streaming.carts import AbandonedCarts
from rill.streaming.ranking import TopPages
from rill.streaming.sources import decode_messages, kafka_stream, socket_stream, table_stream, text_stream
from rill.streaming.windows import FeedWindows, WindowedStream, builtin_windowed_counts, clock_windowed_counts
from rill.plans import clicks as _clicks_sql
from rill.plans import feed as _feed_sql
from rill.plans import pairs as _pairs_sql
from rill.plans import words as _words_sql


def _clicks(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "click_events", schemas.CLICK, max_files)


def _pairs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "pair_stream", schemas.PAIR, max_files)


# ----------------------------------------------------------- current values

def running_sum_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Current sum per key over the pair stream (key, total)."""
    updates = srunning.keyed_aggregate(_pairs(spark, data_dir), "key", F.col("value"), "sum", "total")
    return srunning.run_latest(spark, updates, ["key"], work_dir or fresh_dir(spark, "sum-latest"), trigger)


def running_min_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Current minimum per key over the pair stream (key, low)."""
    updates = srunning.keyed_aggregate(_pairs(spark, data_dir), "key", F.col("value"), "min", "low")
    return srunning.run_latest(spark, updates, ["key"], work_dir or fresh_dir(spark, "min-latest"), trigger)


def running_total_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Current total of all values over the pair stream (one row)."""
    updates = srunning.keyed_aggregate(_pairs(spark, data_dir), None, F.col("value"), "sum", "total")
    return srunning.run_latest(spark, updates, [], work_dir or fresh_dir(spark, "total-latest"), trigger)


def running_pv_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Current page views per user over the click stream (user, pv)."""
    updates = srunning.keyed_aggregate(_clicks(spark, data_dir), "user", F.lit(1), "count", "pv")
    return srunning.run_latest(spark, updates, ["user"], work_dir or fresh_dir(spark, "pv-latest"), trigger)


def top_user_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    trigger: dict | None = None) -> DataFrame:
    """The current most active user and their page views (one row)."""
    updates = srunning.user_counts(_clicks(spark, data_dir))
    counts = srunning.run_latest(spark, updates, ["user"], work_dir or fresh_dir(spark, "top-user"), trigger)
    return srunning.leader_of(counts)


# ------------------------------------------------------------ per-row traces

def _run_trace(spark: SparkSession, stream: DataFrame, proc: srunning.RunningTrace, trigger: dict | None) -> DataFrame:
    query = sinks.start(stream, f"{proc.work_dir}/checkpoint", sink=proc, output_mode="append", trigger=trigger)
    sinks.run_to_end(query)
    return spark.read.parquet(proc.output_path).drop("batch_id")


def running_pv_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Page views so far per user on a stream, one output row per click (seq, user, pv)."""
    proc = srunning.RunningTrace(work_dir or fresh_dir(spark, "pv-trace"), "user", None, "count", "pv")
    return _run_trace(spark, _clicks(spark, data_dir, max_files).select("seq", "user"), proc, trigger)


def running_top_user_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """The most active user so far on a stream, one output row per click (seq, user, pv)."""
    proc = srunning.RunningTrace(work_dir or fresh_dir(spark, "top-trace"), "user", None, "count", "pv",
                                 leader=True)
    return _run_trace(spark, _clicks(spark, data_dir, max_files).select("seq", "user"), proc, trigger)


def running_sum_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Running sum per key on the pair stream, one output row per pair (seq, key, total)."""
    proc = srunning.RunningTrace(work_dir or fresh_dir(spark, "sum-trace"), "key", "value", "sum", "total")
    return _run_trace(spark, _pairs(spark, data_dir, max_files), proc, trigger).select("seq", "key", "total")


# --------------------------------------------------------------------- words

def stream_word_count(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      trigger: dict | None = None, text_folder: str | None = None, host: str | None = None,
                      port: int | None = None) -> DataFrame:
    """Word counts kept current over a stream of lines (word, n).

    The lines come from a socket (``host`` and ``port``), from text files
    arriving in ``text_folder``, or by default from the ``text_lines`` table.
    """
    if host is not None and port is not None:
        lines = socket_stream(spark, host, port)
    elif text_folder is not None:
        lines = text_stream(spark, text_folder)
    else:
        lines = table_stream(spark, data_dir, "text_lines", schemas.TEXT_LINE)
    updates = swords.word_count_updates(lines)
    return srunning.run_latest(spark, updates, ["word"], work_dir or fresh_dir(spark, "word-count"), trigger)


def stream_word_count_trace(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Per-token running word counts on a stream (file, line_no, pos, word, n)."""
    work = work_dir or fresh_dir(spark, "word-trace")
    lines = table_stream(spark, data_dir, "text_lines", schemas.TEXT_LINE)
    proc = swords.RunningWordCounts(work)
    query = sinks.start(lines, f"{work}/checkpoint", sink=proc, output_mode="append", trigger=trigger)
    sinks.run_to_end(query)
    return spark.read.parquet(proc.output_path).drop("batch_id")


# ----------------------------------------------------------- event time

def tumbling_pv_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None, size_ms: int = 10_000, offset_ms: int = 1_000,
                       delay_ms: int = 1_000, max_files: int | None = None) -> DataFrame:
    """Page views per user in offset tumbling windows, each emitted once when it closes."""
    work = work_dir or fresh_dir(spark, "tumbling-pv")
    proc = WindowedStream(work, "user", size_ms, offset_ms, delay_ms)
    query = sinks.start(_clicks(spark, data_dir, max_files), f"{work}/checkpoint", sink=proc,
                        output_mode="append", trigger=trigger)
    sinks.run_to_end(query)
    return spark.read.parquet(proc.output_path).drop("batch_id")


def url_window_report_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             trigger: dict | None = None, size_ms: int = 10_000, offset_ms: int = 0,
                             delay_ms: int = 1_000, max_files: int | None = None) -> DataFrame:
    """Per URL window: watermark at emission, bounds, events and distinct users."""
    work = work_dir or fresh_dir(spark, "url-report")
    proc = WindowedStream(work, "url", size_ms, offset_ms, delay_ms, collect_events=True)
    query = sinks.start(_clicks(spark, data_dir, max_files), f"{work}/checkpoint", sink=proc,
                        output_mode="append", trigger=trigger)
    sinks.run_to_end(query)
    return spark.read.parquet(proc.output_path).drop("batch_id")


def hot_pages_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, trigger: dict | None = None,
                     size_ms: int = 3_600_000, slide_ms: int = 300_000, k: int = 10, delay_ms: int = 1_000,
                     max_files: int | None = None) -> DataFrame:
    """The most viewed pages of the past hour, every five minutes of event time; each window is ranked once."""
    proc = TopPages(work_dir or fresh_dir(spark, "hot-pages"), size_ms, slide_ms, k, delay_ms)
    sinks.run_to_end(sinks.start(_clicks(spark, data_dir, max_files), f"{proc.work_dir}/checkpoint", sink=proc,
                                 output_mode="append", trigger=trigger))
    return spark.read.parquet(proc.output_path).drop("batch_id")


def abandoned_carts(spark: SparkSession, data_dir: str, work_dir: str | None = None, trigger: dict | None = None,
                    cart: str = "/cart", checkout: str = "/checkout", wait_ms: int = 1_800_000, delay_ms: int = 1_000,
                    max_files: int | None = None, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Visitors who open the cart and neither come back to it nor check out within half an hour.

    Each is reported once, when the watermark has reached the deadline.
    """
    proc = AbandonedCarts(work_dir or fresh_dir(spark, "carts"), cart, checkout, wait_ms, delay_ms, rows_per_block)
    sinks.run_to_end(sinks.start(_clicks(spark, data_dir, max_files), f"{proc.work_dir}/checkpoint", sink=proc,
                                 output_mode="append", trigger=trigger))
    return spark.read.parquet(proc.output_path).drop("batch_id")


def click_lines_window_pv_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 trigger: dict | None = None, max_files: int | None = None, size_ms: int = 10_000,
                                 offset_ms: int = 1_000, delay_ms: int = 1_000) -> DataFrame:
    """The raw click feed read as a stream: lines parsed (bad ones quarantined),
    then page views per user in offset event-time windows, each window emitted
    once when it closes; window state is checkpointed with the stream."""
    work = work_dir or fresh_dir(spark, "feed-windows")
    proc = FeedWindows(work, size_ms, offset_ms, delay_ms)
    lines = table_stream(spark, data_dir, "click_lines", schemas.CLICK_LINE, max_files)
    query = sinks.start(lines, f"{work}/checkpoint", sink=proc, output_mode="append", trigger=trigger)
    sinks.run_to_end(query)
    return spark.read.parquet(proc.output_path).drop("batch_id")


def late_rows_count_of(spark: SparkSession, clicks_stream: DataFrame, work_dir: str, size_ms: int = 10_000,
                       offset_ms: int = 1_000, delay_ms: int = 1_000,
                       state_partitions: int | None = None) -> DataFrame:
    """Runs Spark's built-in windowed count over a click stream and reports, from
    the query's progress, how many rows its watermark dropped as late.

    One row: micro-batches run, input rows and rows dropped by the watermark.
    The state holds the windows of about two micro-batches, so ``state_partitions``
    should fit the size of a micro-batch, not that of the whole input.
    """
    counts = builtin_windowed_counts(clicks_stream, "user", size_ms, offset_ms, delay_ms)
    query = sinks.start(counts, f"{work_dir}/checkpoint", output_mode="append", fmt="parquet",
                        path=f"{work_dir}/windows", state_partitions=state_partitions)
    dropped, rows, batches = 0, 0, 0
    for progress in sinks.watch_to_end(query):
        if progress.numInputRows == 0 and not progress.stateOperators:
            continue
        batches += 1
        rows += progress.numInputRows
        for op in progress.stateOperators:
            dropped += op.numRowsDroppedByWatermark
    return spark.createDataFrame([(batches, rows, dropped)], "batches long, input_rows long, rows_dropped long")


def late_rows_stream_count(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files: int | None = None, size_ms: int = 10_000, offset_ms: int = 1_000,
                           delay_ms: int = 1_000, state_partitions: int | None = None) -> DataFrame:
    """Rows the built-in streaming windowed count drops as late, over the click table."""
    return late_rows_count_of(spark, _clicks(spark, data_dir, max_files), work_dir or fresh_dir(spark, "late-count"),
                              size_ms, offset_ms, delay_ms, state_partitions)


# ----------------------------------------------------------- processing time

def live_proctime_pv(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     trigger: dict | None = None, size_ms: int = 5_000, max_files: int | None = None) -> DataFrame:
    """Page views per user in processing-time windows of the wall clock at processing."""
    updates = clock_windowed_counts(_clicks(spark, data_dir, max_files), "user", size_ms)
    return srunning.run_latest(spark, updates, ["user", "window_start", "window_end"],
                               work_dir or fresh_dir(spark, "live-proctime"), trigger)


# ------------------------------------------------------------ ingest and SQL

def click_feed_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      trigger: dict | None = None, bootstrap_servers: str | None = None, topic: str = "clicks",
                      group_id: str | None = None, starting: str = "earliest") -> DataFrame:
    """Lands click-topic messages (partition, offset, value text) in a table, resumably.

    With ``bootstrap_servers`` the messages come from a Kafka ``topic`` read by
    consumer group ``group_id``, starting at ``starting`` ('latest' or
    'earliest') when the checkpoint holds no progress; without it the
    ``click_lines`` table folder stands in for the topic. Its files of before the
    first run are then passed over with 'latest'. Progress lives in the
    checkpoint, so a rerun with the same ``work_dir`` resumes after the last
    landed message.
    """
    work = work_dir or fresh_dir(spark, "click-ingest")
    if bootstrap_servers:
        landed = kafka_stream(spark, bootstrap_servers, topic, group_id, starting)
    else:
        landed = decode_messages(table_stream(spark, data_dir, "click_lines", schemas.CLICK_LINE))
        if starting == "latest" and sinks.is_new(spark, f"{work}/landed"):
            sinks.run_to_end(sinks.start(landed.where(F.lit(False)), f"{work}/checkpoint", output_mode="append",
                                         fmt="parquet", path=f"{work}/landed"))
    query = sinks.start(landed, f"{work}/checkpoint", output_mode="append", trigger=trigger, fmt="parquet",
                        path=f"{work}/landed")
    sinks.run_to_end(query)
    return spark.read.schema(landed.schema).parquet(f"{work}/landed")


def user_urls_by_sql(spark: SparkSession, clicks: DataFrame, user: str, view: str = "clicks") -> DataFrame:
    """(user, url) of one user's clicks: the clicks registered as a view and
    filtered by SQL with the user bound as a parameter. Works on tables and streams."""
    clicks.createOrReplaceTempView(view)
    return spark.sql(f"SELECT c.user, c.url FROM {view} c WHERE c.user = :user", args={"user": user})


def user_urls(clicks: DataFrame, user: str) -> DataFrame:
    """The same selection as column expressions."""
    return clicks.select("user", "url").where(F.col("user") == F.lit(user))


def table_select_where(spark: SparkSession, data_dir: str, user: str = "svc-probe", work_dir: str | None = None,
                       trigger: dict | None = None, view: str = "clicks") -> DataFrame:
    """The click stream as a named view, filtered to one user by SQL with a bound
    parameter, as an append-only stream of (user, url)."""
    work = work_dir or fresh_dir(spark, "select-where")
    selected = user_urls_by_sql(spark, _clicks(spark, data_dir), user, view)
    query = sinks.start(selected, f"{work}/checkpoint", output_mode="append", trigger=trigger, fmt="parquet",
                        path=f"{work}/rows")
    sinks.run_to_end(query)
    return spark.read.parquet(f"{work}/rows")


# ------------------------------------------------------------------- export

def event_text_export(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      trigger: dict | None = None, max_seconds: float = 1.0, max_bytes: int = 1 << 30,
                      writers: int | None = None) -> DataFrame:
    """Every click as an ``Event{...}`` text line, in folders by the UTC hour of proc_time (``yyyy-MM-dd--HH``).

    Files roll after ``max_seconds`` or ``max_bytes``; a restart neither loses nor
    doubles lines. ``writers`` fixes the number of writing tasks, spreading the rows
    evenly over them.
    """
    work = work_dir or fresh_dir(spark, "event-text")
    utc_wall_clock = F.convert_timezone(None, F.lit("UTC"), F.col("proc_time"))
    lines = _clicks(spark, data_dir).select(
        F.date_format(utc_wall_clock, "yyyy-MM-dd--HH").alias("folder"),
        format_event(F.col("user"), F.col("url"), F.col("timestamp")).alias("line"))
    if writers:
        lines = lines.repartition(writers)
    sinks.run_to_end(write_rolling_text(lines, f"{work}/text", f"{work}/checkpoint", max_seconds, max_bytes, trigger))
    return spark.read.option("recursiveFileLookup", "true").text(f"{work}/text", lineSep="\n").select(
        F.col("value").alias("line"))


# Reference SQL for the final results of the streams (DuckDB over the same tables).

RUNNING_SUM_LATEST_SQL = _pairs_sql.RUNNING_SUM_LATEST_SQL
RUNNING_MIN_LATEST_SQL = _pairs_sql.RUNNING_MIN_LATEST_SQL
RUNNING_TOTAL_LATEST_SQL = _pairs_sql.RUNNING_TOTAL_LATEST_SQL
RUNNING_PV_LATEST_SQL = _clicks_sql.RUNNING_PV_LATEST_SQL
TOP_USER_LATEST_SQL = _clicks_sql.TOP_USER_LATEST_SQL
STREAM_WORD_COUNT_SQL = _words_sql.BATCH_WORD_COUNT_SQL
# A stream emits the raw-feed windows closed by its final watermark.
CLICK_LINES_WINDOW_PV_STREAM_SQL = (
    "SELECT * FROM (" + _feed_sql.CLICK_LINES_WINDOW_PV_SQL + ") w WHERE w.window_end - 1 <= (WITH "
    + _feed_sql.CHECKED_LINES_SQL + " SELECT max(CAST(f[3] AS BIGINT)) - 1001 FROM checked WHERE reason IS NULL)")
RUNNING_PV_STREAM_SQL = _clicks_sql.RUNNING_PV_PER_USER_SQL
RUNNING_TOP_USER_STREAM_SQL = _clicks_sql.RUNNING_TOP_USER_SQL
RUNNING_SUM_STREAM_SQL = _pairs_sql.RUNNING_SUM_PER_KEY_SQL
STREAM_WORD_COUNT_TRACE_SQL = _words_sql.BOUNDED_WORD_COUNT_TRACE_SQL
# Only windows closed by the final watermark are emitted by a stream.
TUMBLING_PV_STREAM_SQL = ("SELECT * FROM (" + _clicks_sql.TUMBLING_PV_PER_USER_SQL + ") "
                          'WHERE window_end - 1 <= (SELECT max("timestamp") - 1001 FROM click_events)')
HOT_PAGES_STREAM_SQL = """
WITH seen AS (
  SELECT url, "timestamp" AS t,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001 AS watermark
  FROM click_events WHERE "timestamp" IS NOT NULL
), ends AS (
  SELECT url, watermark, unnest(generate_series((t // 300000 + 1) * 300000, (t // 300000 + 12) * 300000, 300000)) AS e
  FROM seen WHERE url IS NOT NULL
), counts AS (
  SELECT e, url, count(*) AS pv FROM ends
  WHERE (watermark IS NULL OR e - 1 > watermark) AND e - 1 <= (SELECT max("timestamp") - 1001 FROM click_events)
  GROUP BY e, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY pv DESC, url) AS "rank" FROM counts
)
SELECT e - 3600000 AS window_start, e AS window_end, "rank", url, pv FROM ranked WHERE "rank" <= 10
"""
ABANDONED_CARTS_SQL = """
WITH seen AS (
  SELECT "user", url, seq, "timestamp" AS t, coalesce(
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001,
         -4000000000000000000) AS watermark
  FROM click_events WHERE "timestamp" IS NOT NULL
), steps AS (
  SELECT "user", url, seq, t, min(watermark) AS watermark FROM seen
  WHERE "user" IS NOT NULL AND url IN ('/cart', '/checkout') GROUP BY ALL
)
SELECT "user", t AS cart_time, t + 1800000 AS deadline FROM steps c
WHERE url = '/cart' AND watermark < t + 1800000 AND t + 1800000 <= (SELECT max("timestamp") - 1001 FROM click_events)
  AND NOT EXISTS (
    SELECT 1 FROM steps s
    WHERE s."user" = c."user" AND (s.t > c.t OR (s.t = c.t AND s.seq > c.seq))
      AND s.t <= c.t + 1800000 AND s.watermark < c.t + 1800000)
"""
CLICK_FEED_INGEST_SQL = 'SELECT "partition", "offset", value FROM click_lines'
TABLE_SELECT_WHERE_SQL = "SELECT \"user\", url FROM click_events WHERE \"user\" = 'svc-probe'"
EVENT_TEXT_EXPORT_SQL = """
SELECT 'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || '}' AS line
FROM click_events
"""
