"""Streams against their batch twins, fed over several micro-batches, and restarts
from a checkpoint that neither lose nor repeat anything."""

from __future__ import annotations

import os
import re
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare
from conftest import data_dir
from rill.plans import clicks, pairs, streams, words
from rill.sinks.rolling import RollingWriter


def stage(table: str, source_dir: str, target_dir: str, parts: int, order: list[str], upto: int | None = None,
          start: int = 0):
    """Writes a table as ``parts`` files in arrival order, oldest first, so a file
    stream with one file per trigger replays it in order. Files ``start`` to
    ``upto`` are written."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet")).sort_by([(c, "ascending") for c in order])
    step = -(-data.num_rows // parts)
    os.makedirs(target_dir, exist_ok=True)
    now = time.time()
    for i in range(start, parts if upto is None else upto):
        path = os.path.join(target_dir, f"{table}.parquet", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (now - 1000 + i, now - 1000 + i))


CLOSED = ' WHERE window_end - 1 <= (SELECT max("timestamp") - 1001 FROM click_events)'


@pytest.mark.parametrize("parts", [1, 5])
def test_tumbling_stream_equals_batch(spark, scratch, parts):
    src = data_dir("odd")
    stage("click_events", src, f"{scratch}/in", parts, ["seq"])
    out = streams.tumbling_pv_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    con = compare.duck(src)
    missing, extra, _, _ = compare.diff(out, con, f"SELECT * FROM ({clicks.TUMBLING_PV_PER_USER_SQL}){CLOSED}")
    assert not missing and not extra


def test_tumbling_stream_restart(spark, scratch):
    src = data_dir("sf0.001")
    stage("click_events", src, f"{scratch}/in", 6, ["seq"], upto=3)
    streams.tumbling_pv_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    stage("click_events", src, f"{scratch}/in", 6, ["seq"], start=3)
    out = streams.tumbling_pv_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    con = compare.duck(src)
    missing, extra, _, _ = compare.diff(out, con, f"SELECT * FROM ({clicks.TUMBLING_PV_PER_USER_SQL}){CLOSED}")
    assert not missing and not extra


def test_url_report_stream_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    stage("click_events", src, f"{scratch}/in", 4, ["seq"])
    out = streams.url_window_report_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    assert out.where("watermark < window_end - 1").count() == 0
    con = compare.duck(src)
    sql = f"SELECT * EXCLUDE (watermark) FROM ({clicks.URL_WINDOW_REPORT_SQL}){CLOSED}"
    missing, extra, _, _ = compare.diff(out.drop("watermark"), con, sql)
    assert not missing and not extra


@pytest.mark.parametrize("job,table,order,sql,keys", [
    (streams.running_sum_latest, "pair_stream", ["seq"], pairs.RUNNING_SUM_LATEST_SQL, None),
    (streams.running_pv_latest, "click_events", ["seq"], clicks.RUNNING_PV_LATEST_SQL, None),
    (streams.top_user_latest, "click_events", ["seq"], clicks.TOP_USER_LATEST_SQL, None),
    (streams.running_total_latest, "pair_stream", ["seq"], pairs.RUNNING_TOTAL_LATEST_SQL, None),
    (streams.stream_word_count, "text_lines", ["file", "line_no"], words.BATCH_WORD_COUNT_SQL, None),
    (streams.stream_word_count_trace, "text_lines", ["file", "line_no"], words.BOUNDED_WORD_COUNT_TRACE_SQL, None),
])
def test_latest_streams_survive_restart(spark, scratch, job, table, order, sql, keys):
    src = data_dir("odd")
    stage(table, src, f"{scratch}/in", 4, order, upto=2)
    job(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    stage(table, src, f"{scratch}/in", 4, order, start=2)
    out = job(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    missing, extra, _, _ = compare.diff(out, compare.duck(src), sql)
    assert not missing and not extra


def test_ingest_lands_each_message_once(spark, scratch):
    src = data_dir("odd")
    stage("click_lines", src, f"{scratch}/in", 3, ["partition", "offset"], upto=1)
    streams.click_feed_ingest(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    stage("click_lines", src, f"{scratch}/in", 3, ["partition", "offset"], start=1)
    out = streams.click_feed_ingest(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    missing, extra, _, _ = compare.diff(out, compare.duck(src), streams.CLICK_FEED_INGEST_SQL)
    assert not missing and not extra


def test_text_export_restart_keeps_every_line_once(spark, scratch):
    src = data_dir("sf0.001")
    stage("click_events", src, f"{scratch}/in", 2, ["seq"], upto=1)
    streams.event_text_export(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    stage("click_events", src, f"{scratch}/in", 2, ["seq"], start=1)
    out = streams.event_text_export(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    missing, extra, _, _ = compare.diff(out, compare.duck(src), streams.EVENT_TEXT_EXPORT_SQL)
    assert not missing and not extra
    hours = os.listdir(f"{scratch}/work/text")
    assert hours and all(re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", hour) for hour in hours)


def test_text_files_roll_by_size_and_time(spark, scratch):
    src = data_dir("sf0.001")
    count = {}
    for name, limits in (("whole", {"max_seconds": 1e9}), ("size", {"max_seconds": 1e9, "max_bytes": 2000}),
                         ("time", {"max_seconds": 0})):
        out = streams.event_text_export(spark, src, work_dir=f"{scratch}/{name}", writers=1, **limits)
        missing, extra, _, _ = compare.diff(out, compare.duck(src), streams.EVENT_TEXT_EXPORT_SQL)
        assert not missing and not extra
        files = [path for path in Path(scratch, name, "text").rglob("*") if path.is_file()]
        count[name] = len(files)
        if name == "size":  # only a single line may be longer
            assert all(path.stat().st_size <= 2000 or path.read_bytes().count(b"\n") == 1 for path in files)
    assert count["whole"] == len(os.listdir(f"{scratch}/whole/text")) < count["size"]
    assert count["time"] >= count["whole"]


def test_rolled_files_of_a_replayed_batch_count_once(scratch):
    """The stream stops at any point of a commit and Spark runs the batch again."""
    lines = [("h1", "a"), ("h2", "b"), ("h1", "c\u00e9")]
    batch = pa.RecordBatch.from_pylist([{"folder": folder, "line": line} for folder, line in lines])

    def visible(root):
        return sorted((path.parent.name, line) for path in Path(root).rglob("part-*")
                      for line in path.read_text("utf-8").splitlines())

    for moved in range(3):
        writer = RollingWriter(f"{scratch}/{moved}/out", f"{scratch}/{moved}/log", 1.0, 1 << 30)
        first = writer.write(iter([batch]))
        assert visible(writer.path) == []
        writer.commit([first, None], 0)
        for hidden, final in first.files[moved:]:  # as if it had stopped after some files
            os.rename(f"{writer.path}/{final}", f"{writer.path}/{hidden}")
        writer.commit([writer.write(iter([batch, batch.slice(0, 0)]))], 0)
        assert visible(writer.path) == sorted(lines)
        writer.abort([writer.write(iter([batch]))], 1)
        assert not list(Path(writer.path).rglob(".part-*"))


@pytest.mark.parametrize("job,table,sql", [
    (streams.running_pv_stream, "click_events", streams.RUNNING_PV_STREAM_SQL),
    (streams.running_top_user_stream, "click_events", streams.RUNNING_TOP_USER_STREAM_SQL),
    (streams.running_sum_stream, "pair_stream", streams.RUNNING_SUM_STREAM_SQL),
])
def test_running_trace_streams_over_batches_and_restart(spark, scratch, job, table, sql):
    src = data_dir("odd")
    stage(table, src, f"{scratch}/in", 5, ["seq"], upto=2)
    job(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    stage(table, src, f"{scratch}/in", 5, ["seq"], start=2)
    out = job(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    missing, extra, _, _ = compare.diff(out, compare.duck(src), sql)
    assert not missing and not extra


def test_feed_window_stream_equals_closed_batch_windows(spark, scratch):
    from rill.plans import feed

    src = data_dir("odd")
    stage("click_lines", src, f"{scratch}/in", 4, ["arrival", "partition", "offset"], upto=2)
    streams.click_lines_window_pv_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    stage("click_lines", src, f"{scratch}/in", 4, ["arrival", "partition", "offset"], start=2)
    out = streams.click_lines_window_pv_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    sql = streams.CLICK_LINES_WINDOW_PV_STREAM_SQL
    missing, extra, _, _ = compare.diff(out, compare.duck(src), sql)
    assert not missing and not extra
    quarantined = spark.read.parquet(f"{scratch}/work/quarantine").count()
    assert quarantined == feed.bad_click_lines(spark, src).count()


def test_word_counts_from_text_files(spark, scratch):
    from rill.plans import words as word_jobs

    src = data_dir("odd")
    lines = pq.read_table(os.path.join(src, "text_lines.parquet")).column("value").to_pylist()
    os.makedirs(f"{scratch}/text/a")
    # Lines written as UTF-8 files, one of them with CRLF line ends.
    with open(f"{scratch}/text/a/one.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines[:700]) + "\r\n")
    with open(f"{scratch}/text/two.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines[700:]))
    con = compare.duck(src)
    batch = word_jobs.word_count_files(spark, f"{scratch}/text", f"{scratch}/counts")
    missing, extra, _, _ = compare.diff(batch, con, words.BATCH_WORD_COUNT_SQL)
    assert not missing and not extra
    streamed = streams.stream_word_count(spark, src, work_dir=f"{scratch}/work", text_folder=f"{scratch}/text")
    missing, extra, _, _ = compare.diff(streamed, con, words.BATCH_WORD_COUNT_SQL)
    assert not missing and not extra


def test_current_state_stream_over_batches_and_restart(spark, scratch):
    from rill.plans import cdc

    src = data_dir("odd")
    os.makedirs(f"{scratch}/in")
    pq.write_table(pq.read_table(os.path.join(src, "table_snapshot.parquet")), f"{scratch}/in/table_snapshot.parquet")
    stage("change_feed", src, f"{scratch}/in", 4, ["offset"], upto=2)
    cdc.cdc_apply_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    stage("change_feed", src, f"{scratch}/in", 4, ["offset"], start=2)
    out = cdc.cdc_apply_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work")
    missing, extra, _, _ = compare.diff(out, compare.duck(src), cdc.CDC_APPLY_STREAM_SQL, json_columns=("row_json",))
    assert not missing and not extra


@pytest.mark.parametrize("mode", ["initial", "latest"])
def test_capture_stream_of_a_feed_in_part_files(spark, scratch, mode):
    from rill.plans import cdc

    src = data_dir("odd")
    stage("change_feed", src, f"{scratch}/in", 4, ["offset"])
    pq.write_table(pq.read_table(os.path.join(src, "table_snapshot.parquet")), f"{scratch}/in/table_snapshot.parquet")
    out = cdc.change_capture_feed(spark, f"{scratch}/in", work_dir=f"{scratch}/work", mode=mode)
    again = cdc.change_capture_feed(spark, f"{scratch}/in", work_dir=f"{scratch}/work", mode=mode)
    sql = cdc.CDC_INITIAL_START_SQL if mode == "initial" else cdc.CDC_LATEST_START_SQL
    for rows in (out, again):
        missing, extra, _, _ = compare.diff(rows.drop("envelope"), compare.duck(src), sql,
                                            json_columns=("before", "after"))
        assert not missing and not extra


def test_other_tables_with_the_same_prefix_are_not_read(spark, scratch):
    from rill import schemas
    from rill.streaming import sinks
    from rill.streaming.sources import table_stream

    stage("click_events", data_dir("odd"), f"{scratch}/in", 3, ["seq"])
    stage("click_events", data_dir("odd"), f"{scratch}/other", 1, ["seq"])
    os.rename(f"{scratch}/other/click_events.parquet", f"{scratch}/in/click_events_old.parquet")
    stream = table_stream(spark, f"{scratch}/in", "click_events", schemas.CLICK)
    sinks.run_to_end(sinks.start(stream, f"{scratch}/ckpt", output_mode="append", path=f"{scratch}/out"))
    rows = pq.read_table(os.path.join(data_dir("odd"), "click_events.parquet")).num_rows
    assert spark.read.parquet(f"{scratch}/out").count() == rows


@pytest.mark.parametrize("kind,value,table,sql", [
    ("count", None, "click_events", clicks.RUNNING_PV_PER_USER_SQL),
    ("sum", "value", "pair_stream", pairs.RUNNING_SUM_PER_KEY_SQL),
    ("min", "value", "pair_stream", pairs.RUNNING_MIN_PER_KEY_SQL),
])
def test_keyed_state_trace_over_batches_and_restart(spark, scratch, kind, value, table, sql):
    from rill.streaming import sinks
    from rill.streaming.running import keyed_running_state
    from rill.streaming import sinks
    from rill.streaming.sources import table_stream
    from rill import schemas

    src = data_dir("odd")
    key, out = ("user", "pv") if table == "click_events" else ("key", "total" if kind == "sum" else "low")
    schema = schemas.CLICK if table == "click_events" else schemas.PAIR
    for start, upto in ((0, 2), (2, None)):
        stage(table, src, f"{scratch}/in", 4, ["seq"], upto=upto, start=start)
        traced = keyed_running_state(table_stream(spark, f"{scratch}/in", table, schema, 1), key, value, kind, out)
        query = sinks.start(traced, f"{scratch}/ckpt", output_mode="append", fmt="parquet", path=f"{scratch}/out")
        sinks.run_to_end(query)
    missing, extra, _, _ = compare.diff(spark.read.parquet(f"{scratch}/out").select("seq", key, out),
                                        compare.duck(src), sql)
    assert not missing and not extra


def test_user_fold_in_keyed_state(spark, scratch):
    from rill import schemas
    from rill.streaming import sinks
    from rill.streaming.running import keyed_running_state
    from rill.streaming import sinks
    from rill.streaming.sources import table_stream

    src = data_dir("odd")
    stage("pair_stream", src, f"{scratch}/in", 3, ["seq"])
    stream = table_stream(spark, f"{scratch}/in", "pair_stream", schemas.PAIR, 1).where("value IS NOT NULL")
    traced = keyed_running_state(stream, "key", "value", "sum", "total", fold=lambda a, b: a + b)
    sinks.run_to_end(sinks.start(traced, f"{scratch}/ckpt", output_mode="append", fmt="parquet", path=f"{scratch}/out"))
    sql = ("SELECT seq, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq) AS BIGINT) AS total "
           "FROM pair_stream WHERE value IS NOT NULL")
    missing, extra, _, _ = compare.diff(spark.read.parquet(f"{scratch}/out").select("seq", "key", "total"),
                                        compare.duck(src), sql)
    assert not missing and not extra


def test_user_accumulator_on_a_stream(spark, scratch):
    from rill import schemas
    from rill.operators.windows import with_proc_window
    from rill.streaming.running import run_latest, stream_accumulate
    from rill.streaming import sinks
    from rill.streaming.sources import table_stream

    src = data_dir("odd")
    stage("click_events", src, f"{scratch}/in", 3, ["seq"])
    windowed = with_proc_window(table_stream(spark, f"{scratch}/in", "click_events", schemas.CLICK, 1), 5_000)
    updates = stream_accumulate(windowed, ["user", "window_start", "window_end"], ["user"],
                                create=lambda: (set(), 0), add=lambda acc, u: (acc[0] | {u}, acc[1] + 1),
                                result=lambda acc: acc[1] / len(acc[0]), out="avg_pv")
    out = run_latest(spark, updates, ["user", "window_start", "window_end"], f"{scratch}/work")
    missing, extra, _, _ = compare.diff(out, compare.duck(src), clicks.PROCTIME_AVG_PV_PER_USER_SQL)
    assert not missing and not extra


def test_text_export_with_fixed_writers(spark, scratch):
    src = data_dir("sf0.001")
    out = streams.event_text_export(spark, src, work_dir=f"{scratch}/work", writers=4)
    missing, extra, _, _ = compare.diff(out, compare.duck(src), streams.EVENT_TEXT_EXPORT_SQL)
    assert not missing and not extra
    for bucket in os.listdir(f"{scratch}/work/text"):
        parts = [f for f in os.listdir(f"{scratch}/work/text/{bucket}") if f.endswith(".txt")]
        assert 1 <= len(parts) <= 4


def test_compacted_changelog_reads_the_same(spark, scratch):
    from rill.streaming import sinks
    from rill.streaming.running import keyed_aggregate
    from rill.streaming import sinks
    from rill.streaming.sources import table_stream
    from rill import schemas
    from pyspark.sql import functions as F

    src = data_dir("odd")
    work = f"{scratch}/work"

    def run():
        updates = keyed_aggregate(table_stream(spark, f"{scratch}/in", "pair_stream", schemas.PAIR, 1), "key",
                                  F.col("value"), "sum", "total")
        sinks.run_to_end(sinks.start(updates, f"{work}/checkpoint", sink=sinks.changelog(f"{work}/changes")))

    stage("pair_stream", src, f"{scratch}/in", 4, ["seq"], upto=2)
    run()
    sinks.compact_changelog(spark, f"{work}/changes", ["key"], f"{scratch}/base1")
    stage("pair_stream", src, f"{scratch}/in", 4, ["seq"], start=2)
    run()
    current = sinks.latest_per_key(spark, f"{work}/changes", ["key"], base=f"{scratch}/base1")
    missing, extra, _, _ = compare.diff(current, compare.duck(src), pairs.RUNNING_SUM_LATEST_SQL)
    assert not missing and not extra
    sinks.compact_changelog(spark, f"{work}/changes", ["key"], f"{scratch}/base2", previous_base=f"{scratch}/base1")
    again = sinks.latest_per_key(spark, f"{work}/changes", ["key"], base=f"{scratch}/base2")
    missing, extra, _, _ = compare.diff(again, compare.duck(src), pairs.RUNNING_SUM_LATEST_SQL)
    assert not missing and not extra


def test_live_windows_use_the_clock_at_processing(spark, scratch):
    clicks = spark.read.parquet(f"{data_dir('sf0.001')}/click_events.parquet")
    clicks.repartition(3).write.parquet(f"{scratch}/tables/click_events.parquet")
    before = time.time_ns() // 1_000_000
    found = streams.live_proctime_pv(spark, f"{scratch}/tables", f"{scratch}/work", size_ms=100, max_files=1).collect()
    after = time.time_ns() // 1_000_000
    assert sum(r.pv for r in found) == clicks.count()
    assert all(r.window_end - r.window_start == 100 for r in found)
    assert all(before < r.window_end and r.window_start <= after for r in found)
    assert len({r.window_start for r in found}) >= 3  # one or more for each of the three micro-batches


def test_state_partitions_are_set_for_one_stream_only(spark, scratch):
    stage("click_events", data_dir("sf0.001"), f"{scratch}/in", 3, ["seq"])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = {}
    for n in (None, 3):
        work = f"{scratch}/work-{n}"
        found[n] = streams.late_rows_stream_count(spark, f"{scratch}/in", work, max_files=1, state_partitions=n).collect()
        state = Path(work, "checkpoint", "state", "0")
        assert len([p for p in state.iterdir() if p.name.isdigit()]) == (n or int(usual))
        assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert found[None] == found[3]
