"""The micro-batch processors of the streams, called batch by batch as Spark's
foreachBatch does: any split of the input gives the batch result, and a batch
that is run again (a retry after a failure) changes nothing."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import norm
from rill import schemas
from rill.operators import running, windows
from rill.streaming.running import RunningTrace
from rill.streaming.windows import WindowedStream

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 60_000))),
                  min_size=1, max_size=30)


def clicks(spark, events):
    return spark.createDataFrame([(i, u, "/u" if i % 2 else "/v", t, None) for i, (u, t) in enumerate(events)],
                                 schemas.CLICK)


def feed_batches(spark, proc, df, cuts, retry):
    """Calls ``proc`` on consecutive seq ranges of ``df``; batch ``retry`` runs twice."""
    bounds = [0, *sorted(set(cuts)), df.count() + 1]
    batch_id = 0
    for lo, hi in zip(bounds, bounds[1:]):
        batch = df.where(f"seq >= {lo} AND seq < {hi}")
        proc(batch, batch_id)
        if batch_id == retry:
            proc(batch, batch_id)
        batch_id += 1


@SETTINGS
@given(events=EVENTS, cuts=st.lists(st.integers(1, 30), max_size=4), retry=st.integers(0, 4),
       report=st.booleans())
def test_windowed_stream_equals_closed_batch_windows(spark, events, cuts, retry, report):
    df = clicks(spark, events)
    work = tempfile.mkdtemp(prefix="run-windows-")
    key = "url" if report else "user"
    proc = WindowedStream(work, key, 10_000, 1_000, 1_000, collect_events=report)
    feed_batches(spark, proc, df, cuts, retry)
    times = [t for _, t in events if t is not None]
    if not times:
        return
    final = max(times) - 1001
    if report:
        expected = windows.window_report(df, "url", 10_000, 1_000, 1_000).drop("watermark")
        cols = ["url", "window_start", "window_end", "events", "n_users"]
    else:
        expected = windows.tumbling_counts(df, "user", 10_000, 1_000, 1_000)
        cols = ["user", "window_start", "window_end", "pv"]
    want = Counter(norm(r) for r in expected.where(f"window_end - 1 <= {final}").select(*cols).collect())
    got = Counter(norm(r) for r in spark.read.parquet(proc.output_path).select(*cols).collect())
    assert got == want


def test_a_micro_batch_keeps_its_clicks_but_not_the_windows(spark, monkeypatch):
    """Windows hold all their clicks again, so keeping them too would take the memory twice."""
    df = clicks(spark, [("a", 0), (None, 5_000), ("b", 70_000)])
    kept, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    WindowedStream(tempfile.mkdtemp(prefix="run-kept-"), "url", collect_events=True)(df, 0)
    assert kept == [["seq", "user", "url", "timestamp"]]


def test_window_report_of_copies_missing_urls_and_empty_batches(spark):
    rows = [(seq, user, url, t, None) for seq, user, url, t in [
        (0, "a", "/u", 1_000), (0, "a", "/u", 1_000), (1, None, None, 2_000), (2, "b", "/u", None),
        (3, "b", "/u", 9_000), (3, "b", "/u", 9_000), (4, None, None, 10_500), (5, "a", "/u", 8_000),
        (6, "a", "/v", 30_000), (7, "c", "/u", 9_500), (8, "c", None, 31_000)]]
    df = spark.createDataFrame(rows, schemas.CLICK)
    proc = WindowedStream(tempfile.mkdtemp(prefix="run-copies-"), "url", 10_000, 0, 1_000, collect_events=True)
    for batch_id, seqs in enumerate(["seq < 3", "false", "seq between 3 and 4", "seq = 5", "seq > 5"]):
        proc(df.where(seqs), batch_id)
    cols = ["url", "window_start", "window_end", "events", "n_users"]
    expected = windows.window_report(df, "url", 10_000, 0, 1_000).where("window_end - 1 <= 29999").select(*cols)
    found = spark.read.parquet(proc.output_path).select(*cols)
    assert Counter(norm(r) for r in found.collect()) == Counter(norm(r) for r in expected.collect())
    assert found.where("url = '/u'").selectExpr("size(events)").first()[0] == 5


@SETTINGS
@given(events=EVENTS, cuts=st.lists(st.integers(1, 30), max_size=4), retry=st.integers(0, 4),
       leader=st.booleans())
def test_running_trace_equals_batch_trace(spark, events, cuts, retry, leader):
    df = clicks(spark, events).select("seq", "user")
    proc = RunningTrace(tempfile.mkdtemp(prefix="run-trace-"), "user", None, "count", "pv", leader=leader)
    feed_batches(spark, proc, df, cuts, retry)
    expected = running.running_leader(df) if leader else running.running_count(df, "user", "pv")
    want = Counter(tuple(r) for r in expected.select("seq", "user", "pv").collect())
    got = Counter(tuple(r) for r in spark.read.parquet(proc.output_path).select("seq", "user", "pv").collect())
    assert got == want


def test_batches_out_of_order_raise_an_error(spark):
    df = clicks(spark, [("a", 1_000 * i) for i in range(6)])
    for make in (lambda work: RunningTrace(work, "user", None, "count", "pv"), WindowedStream):
        proc = make(tempfile.mkdtemp(prefix="run-order-"))
        proc(df.where("seq in (2, 3)"), 0)
        proc(df.limit(0), 1)
        proc(df.where("seq >= 3"), 2)
        with pytest.raises(ValueError, match="before"):
            proc(df.where("seq < 2"), 3)


LINES = st.lists(st.text(st.sampled_from(list("ab  c")), max_size=8), min_size=1, max_size=20)


@SETTINGS
@given(lines=LINES, cuts=st.lists(st.integers(1, 20), max_size=3), retry=st.integers(0, 3))
def test_running_word_counts_equal_batch_trace(spark, lines, cuts, retry):
    from rill.operators import words
    from rill.streaming.words import RunningWordCounts

    # Lines of two files in path order; seq numbers them in arrival order.
    rows = [(i, "f1" if i < len(lines) // 2 else "f2", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "seq long, file string, line_no int, value string")
    proc = RunningWordCounts(tempfile.mkdtemp(prefix="run-words-"), lines_per_block=2)
    feed_batches(spark, proc, df, cuts, retry)
    expected = words.running_word_counts(words.tokenize(df.select("file", "line_no", "value")), 2, 3)
    cols = ["file", "line_no", "pos", "word", "n"]
    want = Counter(norm(r) for r in expected.select(*cols).collect())
    got = Counter(norm(r) for r in spark.read.parquet(proc.output_path).select(*cols).collect())
    assert got == want


def test_totals_are_written_for_the_keys_of_the_batch(spark):
    """Each folder holds the keys of the batches it takes in, and a few folders hold all batches before any."""
    from pyspark.sql import functions as F
    from rill.streaming.totals import Totals, folders_before

    path = tempfile.mkdtemp(prefix="run-totals-")
    totals = Totals(spark, path, ["key"], [F.sum("n").alias("n")])
    batches = [[(f"k{i}", 1), ("all", 2), (None, i)] for i in range(11)]
    for i, rows in enumerate(batches):
        own = spark.createDataFrame(rows, "key string, n long")
        for _ in range(1 + i % 2):  # some batches are replayed
            before = totals.before(i, own)
            found = {r.key: r.n for r in before.collect()} if before is not None else {}
            assert found == ({"all": 2 * i, None: sum(range(i))} if i else {})
            totals.add(i, own)
        assert len(folders_before(i)) <= 4
    sizes = [spark.read.parquet(f"{path}/v={i}").count() for i in range(11)]
    assert sizes == [3, 4, 3, 6, 3, 4, 3, 10, 3, 4, 3]


def test_latest_start_lands_only_what_arrives_later(spark, scratch):
    from conftest import data_dir
    from rill.plans import streams
    from test_streams import stage

    job = lambda: streams.click_feed_ingest(spark, f"{scratch}/in", work_dir=f"{scratch}/work", starting="latest")
    stage("click_lines", data_dir("sf0.001"), f"{scratch}/in", 3, ["arrival"], upto=2)
    assert job().count() == 0
    stage("click_lines", data_dir("sf0.001"), f"{scratch}/in", 3, ["arrival"], start=2)
    last = spark.read.parquet(f"{scratch}/in/click_lines.parquet/part-002.parquet")
    assert job().count() == last.count()
