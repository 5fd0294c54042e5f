"""Small hand-built inputs with known results, including the one window report
the original demo printed, and odd rows (nulls, ties, copies, late rows)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rill import schemas
from rill.functions.clicks import format_event
from rill.functions.text import split_words
from rill.operators import cdc, running, transforms, windows, words
from rill.operators.watermarks import watermark_trace
from rill.streaming.capture import CaptureJob

MAX_WM = 9223372036854775807


def clicks_df(spark, rows, proc_ms=None):
    """rows: (user, url, timestamp) in arrival order; seq is the list position."""
    base = dt.datetime(2024, 3, 4)
    data = [(i, u, url, t, base + dt.timedelta(milliseconds=(proc_ms[i] if proc_ms else 0)))
            for i, (u, url, t) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CLICK)


WINDOW_INPUT = [
    ("Andy", "/home", 1699784965000),
    ("Mandy", "/list", 1699784968000),
    ("Fendy", "/goods", 1699784975000),
    ("Fendy", "/home", 1699784985000),
    ("Mandy", "/home", 1699784990000),
    ("Mandy", "/home", 1699784995000),
]

# The report lines as the window job printed them for WINDOW_INPUT (watermark
# interval one second, one second of disorder allowed, 10 s windows by URL).
PRINTED_REPORT = [
    "当前水位线为：1699784973999，窗口为：TimeWindow{start=1699784960000, end=1699784970000}，用户数为："
    "[Event{user='Andy', url='/home', timestamp=1699784965000}]",
    "当前水位线为：1699784973999，窗口为：TimeWindow{start=1699784960000, end=1699784970000}，用户数为："
    "[Event{user='Mandy', url='/list', timestamp=1699784968000}]",
    "当前水位线为：1699784983999，窗口为：TimeWindow{start=1699784970000, end=1699784980000}，用户数为："
    "[Event{user='Fendy', url='/goods', timestamp=1699784975000}]",
    "当前水位线为：1699784993999，窗口为：TimeWindow{start=1699784980000, end=1699784990000}，用户数为："
    "[Event{user='Fendy', url='/home', timestamp=1699784985000}]",
]


def test_window_report_matches_printed_output(spark):
    report = windows.window_report(clicks_df(spark, WINDOW_INPUT), "url", 10_000, 0, 1_000)
    rows = {(r.url, r.window_start): (r.window_end, r.watermark, [e.seq for e in r.events], r.n_users)
            for r in report.collect()}
    assert rows == {
        ("/home", 1699784960000): (1699784970000, 1699784973999, [0], 1),
        ("/list", 1699784960000): (1699784970000, 1699784973999, [1], 1),
        ("/goods", 1699784970000): (1699784980000, 1699784983999, [2], 1),
        ("/home", 1699784980000): (1699784990000, 1699784993999, [3], 1),
        ("/home", 1699784990000): (1699785000000, MAX_WM, [4, 5], 1),
    }
    lines = [r.line for r in windows.report_lines(report).collect() if not r.line.startswith(f"当前水位线为：{MAX_WM}")]
    assert sorted(lines) == sorted(PRINTED_REPORT)


def test_offset_tumbling_counts(spark):
    counts = windows.tumbling_counts(clicks_df(spark, WINDOW_INPUT), "user", 10_000, 1_000, 1_000)
    got = {(r.user, r.window_start, r.window_end, r.pv) for r in counts.collect()}
    assert got == {
        ("Andy", 1699784961000, 1699784971000, 1), ("Mandy", 1699784961000, 1699784971000, 1),
        ("Fendy", 1699784971000, 1699784981000, 1),
        ("Fendy", 1699784981000, 1699784991000, 1), ("Mandy", 1699784981000, 1699784991000, 1),
        ("Mandy", 1699784991000, 1699785001000, 1),
    }


def test_proctime_avg_pv_by_user_and_url(spark):
    df = clicks_df(spark, WINDOW_INPUT, proc_ms=[0, 1, 2, 3, 4, 5])
    by_user = {r.user: r.avg_pv for r in windows.proctime_avg_pv(df, "user", 5_000).collect()}
    assert by_user == {"Andy": 1.0, "Fendy": 2.0, "Mandy": 3.0}
    by_url = {r.url: r.avg_pv for r in windows.proctime_avg_pv(df, "url", 5_000).collect()}
    assert by_url == pytest.approx({"/home": 4 / 3, "/list": 1.0, "/goods": 1.0})


def test_late_rows_follow_the_per_row_rule(spark):
    times = [5000, 11000, 6000, 7000, 15000, 16000, 12000, 40000]
    df = clicks_df(spark, [("k", "/u", t) for t in times])
    traced = {r.seq: r.wm_before for r in watermark_trace(df, 1000).collect()}
    assert traced == {0: None, 1: 3999, 2: 9999, 3: 9999, 4: 9999, 5: 13999, 6: 14999, 7: 14999}
    late = windows.late_rows(df, 10_000, 0, 1_000)
    assert sorted(r.seq for r in late.collect()) == [2, 3]
    counts = {(r.window_start, r.pv) for r in windows.tumbling_counts(df, "user", 10_000, 0, 1_000).collect()}
    assert counts == {(0, 1), (10000, 4), (40000, 1)}


def test_null_timestamps_move_nothing(spark):
    df = clicks_df(spark, [("a", "/x", 5000), ("b", "/y", None), ("a", "/x", 1000)])
    traced = {r.seq: (r.wm_before, r.wm_after) for r in watermark_trace(df, 1000).collect()}
    assert traced == {0: (None, 3999), 2: (3999, 3999)}


PAIRS = [("Andy", 1000), ("Mandy", 2000), ("Fendy", 3000), ("Andy", 4000), ("Fendy", 100)]


@pytest.mark.parametrize("rows_per_block", [1, 2, 1 << 20])
def test_running_pairs(spark, rows_per_block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(PAIRS)], schemas.PAIR)
    kw = {"rows_per_block": rows_per_block}
    sums = {r.seq: r.total for r in running.running_sum(df, **kw).collect()}
    mins = {r.seq: r.low for r in running.running_min(df, **kw).collect()}
    totals = {r.seq: r.total for r in running.running_total(df, **kw).collect()}
    assert sums == {0: 1000, 1: 2000, 2: 3000, 3: 5000, 4: 3100}
    assert mins == {0: 1000, 1: 2000, 2: 3000, 3: 1000, 4: 100}
    assert totals == {0: 1000, 1: 3000, 2: 6000, 3: 10000, 4: 10100}


def test_running_values_ignore_nulls(spark):
    df = spark.createDataFrame([(0, "k", None), (1, "k", 5), (2, "k", None), (3, "k", -2)], schemas.PAIR)
    sums = {r.seq: r.total for r in running.running_sum(df, rows_per_block=1).collect()}
    mins = {r.seq: r.low for r in running.running_min(df, rows_per_block=1).collect()}
    assert sums == {0: None, 1: 5, 2: 5, 3: 3}
    assert mins == {0: None, 1: 5, 2: 5, 3: -2}


LEADER_USERS = ["Andy", "Mandy", "Fendy", "Andy", "Andy", "Andy", "Tndy",
                "Wendy", "Wendy", "Wendy", "Wendy", "Wendy", "Wendy", "Wendy"]


@pytest.mark.parametrize("rows_per_block", [1, 3, 1 << 20])
def test_running_leader_ties_go_to_newer_row(spark, rows_per_block):
    df = clicks_df(spark, [(u, "/p", 1000 * i) for i, u in enumerate(LEADER_USERS)])
    counts = {r.seq: r.pv for r in running.running_count(df, rows_per_block=rows_per_block).collect()}
    assert [counts[i] for i in range(14)] == [1, 1, 1, 2, 3, 4, 1, 1, 2, 3, 4, 5, 6, 7]
    lead = {r.seq: (r.user, r.pv) for r in running.running_leader(df, rows_per_block=rows_per_block).collect()}
    assert [lead[i] for i in range(14)] == [
        ("Andy", 1), ("Mandy", 1), ("Fendy", 1), ("Andy", 2), ("Andy", 3), ("Andy", 4), ("Andy", 4),
        ("Andy", 4), ("Andy", 4), ("Andy", 4), ("Wendy", 4), ("Wendy", 5), ("Wendy", 6), ("Wendy", 7)]
    latest = running.latest_leader(df).first()
    assert (latest.user, latest.pv) == ("Wendy", 7)


def test_count_window(spark):
    df = clicks_df(spark, [(u, "/p", 1000 * i) for i, u in enumerate(LEADER_USERS)])
    fired = sorted((r.user, r.seq, r.pv) for r in running.count_window(df, "user", 3, 2, rows_per_block=2).collect())
    assert fired == [("Andy", 3, 2), ("Andy", 5, 3), ("Wendy", 8, 2), ("Wendy", 10, 3), ("Wendy", 12, 3)]


def test_count_window_sum_matches_brute_force(spark):
    values = [(i, ["a", "b", None][i % 3], (i * 37) % 11 - 3) for i in range(40)]
    df = spark.createDataFrame(values, schemas.PAIR)
    got = {r.seq: r.total for r in running.count_window_sum(df, rows_per_block=5).collect()}
    expected = {}
    for key in ["a", "b", None]:
        rows = [(s, v) for s, k, v in values if k == key]
        for n, (s, _) in enumerate(rows, start=1):
            if n % 2 == 0:
                expected[s] = sum(v for _, v in rows[max(0, n - 3):n])
    assert got == expected


def test_repeated_rows_count_one_after_the_other(spark):
    data = [(7, "a", "/x", 1, None), (7, "a", "/x", 1, None), (9, None, "/y", 2, None), (10, None, "/y", 3, None)]
    df = spark.createDataFrame(data, schemas.CLICK)
    got = sorted((r.seq, r.user, r.pv) for r in running.running_count(df, rows_per_block=1).collect())
    assert got == [(7, "a", 1), (7, "a", 2), (9, None, 1), (10, None, 2)]


def test_transforms_on_inline_events(spark):
    df = clicks_df(spark, [("Andy", "./home", 1000), ("Mandy", "./cart", 2000), ("Fendy", "./fav", 3000),
                           ("Wendy", "./home", 4000), (None, None, None)])
    assert [r.user for r in transforms.map_user(df).orderBy("seq").collect()] == [
        "Andy", "Mandy", "Fendy", "Wendy", None]
    assert [r.seq for r in transforms.filter_user(df, "Andy").collect()] == [0]
    rewritten = [r.user for r in transforms.rewrite_users(df, "Andy", "Mandy").orderBy("seq").collect()]
    assert rewritten == ["BigAndy", "Fendy", "Wendy", None]
    assert [r.user for r in transforms.rewrite_users(df, "Andy", "Andy").orderBy("seq").collect()][0] == "BigAndy"
    urls = [r.url for r in transforms.prefix_urls(df).orderBy("seq").collect()]
    assert urls == ["http://./home", "http://./cart", "http://./fav", "http://./home", None]
    lines = [r.line for r in df.select(format_event(F.col("user"), F.col("url"), F.col("timestamp")).alias("line"))
             .collect()]
    assert "Event{user='Andy', url='./home', timestamp=1000}" in lines
    assert "Event{user='null', url='null', timestamp=null}" in lines


@pytest.mark.parametrize("line,tokens", [
    ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("  ", []),
    ("a\tb", ["a\tb"]), ("Sujo sujo, SUJO", ["Sujo", "sujo,", "SUJO"]), ("é é", ["é", "é"]),
])
def test_split_words(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "value string").select(split_words(F.col("value")).alias("w")).first().w
    assert got == tokens


def test_word_counts_and_trace(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, f"hello {w}") for i, w in enumerate(["world", "stream", "table", "batch", "window"])],
        "file string, line_no int, value string")
    counts = {r.word: r.n for r in words.word_counts(words.tokenize(lines)).collect()}
    assert counts == {"hello": 5, "world": 1, "stream": 1, "table": 1, "batch": 1, "window": 1}
    trace = words.running_word_counts(words.tokenize(lines), lines_per_block=2, tokens_per_block=2)
    hello = sorted((r.line_no, r.n) for r in trace.where("word = 'hello'").collect())
    assert hello == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


# -------------------------------------------------------------- change capture

def _envelope(pos, table, op, before, after, row=0):
    def image(r):
        return None if r is None else {"id": r[0], "v": r[1]}

    return json.dumps({"before": image(before), "after": image(after), "op": op, "ts_ms": 1,
                       "source": {"db": "test", "table": table, "file": "bin.1", "pos": pos, "row": row,
                                  "ts_ms": 1}})


FEED = [
    (10, "t", "c", None, (2, "b")),
    (20, "t", "u", (1, "a"), (1, "z")),
    (30, "t1", "c", None, (7, "q")),
    (40, "t", "d", (2, "b"), None),
    (50, "t1", "u", (7, "q"), (7, "r")),
]


def _feed(spark, extra=()):
    rows = [(i, _envelope(*f)) for i, f in enumerate(FEED)] + list(extra)
    return spark.createDataFrame(rows, schemas.FEED)


def _snapshot(spark):
    rows = [("test", "t", 1, '{"id": 1, "v": "a"}', "bin.1", 10), ("test", "t", 2, '{"id": 2, "v": "b"}', "bin.1", 10),
            ("test", "t1", 7, '{"id": 7, "v": "q"}', "bin.1", 40)]
    return spark.createDataFrame(rows, schemas.SNAPSHOT)


def test_change_feed_routing_and_start_modes(spark):
    # Made-up envelopes for the test: a cut-short copy, a tombstone and a repeat.
    extra = [(5, '{"before": null, "after": {"id": 9'), (6, None), (7, _envelope(*FEED[1]))]
    feed = _feed(spark, extra)
    parsed = cdc.parse_feed(feed)
    assert parsed.count() == 5
    assert cdc.bad_envelopes(feed).count() == 1
    t_only = cdc.filter_tables(parsed, "test", "test.t")
    assert sorted(r.pos for r in t_only.collect()) == [10, 20, 40]
    initial = cdc.initial_start(_snapshot(spark).where("tbl = 't'"), feed, "test", "test.t")
    got = sorted((r.op, r.pos, r.pk) for r in initial.collect())
    assert got == [("d", 40, 2), ("r", 10, 1), ("r", 10, 2), ("u", 20, 1)]
    latest = cdc.latest_start(feed, "bin.1", 10, "test", "test.t")
    assert sorted(r.pos for r in latest.collect()) == [20, 40]
    state = {(r.tbl, r.pk): json.loads(r.row_json) for r in
             cdc.current_state(_snapshot(spark), feed, "test", r"test\..*").collect()}
    assert state == {("t", 1): {"id": 1, "v": "z"}, ("t1", 7): {"id": 7, "v": "r"}}


def test_capture_restart_adds_a_table(spark, scratch):
    feed, snapshot = _feed(spark), _snapshot(spark)
    job = CaptureJob(spark, scratch)
    job.run(snapshot, feed, "test", "test.t", "initial", stop_offset=2)
    job.run(snapshot, feed, "test", "test.t,test.t1", "initial")
    got = sorted((r.tbl, r.op, r.pos, r.pk) for r in job.output().collect())
    assert got == [("t", "d", 40, 2), ("t", "r", 10, 1), ("t", "r", 10, 2), ("t", "u", 20, 1),
                   ("t1", "r", 40, 7), ("t1", "u", 50, 7)]
    env = {r.pos: json.loads(r.envelope) for r in job.output().where("tbl = 't1'").collect()}
    assert env[50]["after"] == {"id": 7, "v": "r"} and env[50]["source"]["table"] == "t1"
    assert env[40]["before"] is None and env[40]["op"] == "r"


def test_server_time(spark):
    snap = spark.createDataFrame([("d", "t", 1, '{"updated_at": "2024-03-06 04:11:48", "created_at": null}', "f", 1)],
                                 schemas.SNAPSHOT)
    row = cdc.server_time(snap).first()
    assert row.created_at is None
    assert row.updated_at.replace(tzinfo=None) == dt.datetime(2024, 3, 5, 20, 11, 48)


def test_start_mode_is_checked():
    from rill.streaming.capture import check_mode

    with pytest.raises(ValueError):
        check_mode("earliest")


def test_collection_source_keeps_list_order(spark):
    from rill.sources.collections import from_rows, from_values

    df = from_rows(spark, [("Andy", "./home", 1000), ("Andy", "./cart", 2000)], "user string, url string, timestamp long")
    assert [(r.seq, r.url) for r in df.orderBy("seq").collect()] == [(0, "./home"), (1, "./cart")]
    assert [r.value for r in from_values(spark, [1, 2, 3]).orderBy("seq").collect()] == [1, 2, 3]


def test_sql_filter_equals_column_filter(spark):
    from rill.plans.streams import user_urls, user_urls_by_sql

    df = clicks_df(spark, [("Andy", "./home", 1000), ("Mandy", "./cart", 2000), ("Andy", "./fav", 3000),
                           (None, "./x", 4000), ("andy", "./y", 5000), ("Andy", "./fav", 3000)])
    by_sql = sorted(tuple(r) for r in user_urls_by_sql(spark, df, "Andy", "clicks_t3").collect())
    by_cols = sorted(tuple(r) for r in user_urls(df, "Andy").collect())
    assert by_sql == by_cols == [("Andy", "./fav"), ("Andy", "./fav"), ("Andy", "./home")]


def test_server_time_tolerates_bad_text(spark):
    # Made-up row image with a malformed datetime.
    snap = spark.createDataFrame([("d", "t", 1, '{"updated_at": "yesterday", "created_at": "2024-13-40 99:00:00"}',
                                   "f", 1)], schemas.SNAPSHOT)
    row = cdc.server_time(snap).first()
    assert row.updated_at is None and row.created_at is None


def test_bad_envelopes_reasons(spark):
    # Made-up envelopes: usable, cut short, an array, a bad op, a null pos, a missing row, a tombstone.
    src = '"source": {"db": "d", "table": "t", "file": "f", "pos": 1, "row": 0}'
    rows = [(0, '{"op": "c", ' + src + ', "after": {"id": 1}}'),
            (1, '{"op": "c", ' + src),
            (2, '[1, 2]'),
            (3, '{"op": "x", ' + src + '}'),
            (4, '{"op": "u", "source": {"db": "d", "table": "t", "file": "f", "pos": null, "row": 0}}'),
            (5, '{"op": "d", "source": {"db": "d", "table": "t", "file": "f", "pos": 1}}'),
            (6, None)]
    feed = spark.createDataFrame(rows, schemas.FEED)
    got = {r.offset: r.reason for r in cdc.bad_envelopes(feed).collect()}
    assert got == {1: "invalid_json", 2: "invalid_json", 3: "invalid_change", 4: "invalid_change",
                   5: "invalid_change"}
    assert cdc.parse_feed(feed).count() == 1


@pytest.mark.parametrize("rows_per_block", [2, 1 << 20])
def test_fold_per_key_matches_python(spark, rows_per_block):
    from rill.operators.udfs import reduce_running

    values = [(i, ["a", "b", None][i % 3] if i % 5 else "a", (i * 7) % 13) for i in range(60)]
    df = spark.createDataFrame(values, schemas.PAIR)
    got = {r.seq: r.reduced for r in reduce_running(df, "key", "value", lambda a, b: a + b,
                                                    rows_per_block=rows_per_block).collect()}
    expected, acc = {}, {}
    for s, k, v in values:
        acc[k] = acc.get(k, 0) + v
        expected[s] = acc[k]
    assert got == expected


def test_fold_keeps_large_integers_exact(spark):
    from rill.operators.udfs import reduce_running

    base = 2 ** 53
    df = spark.createDataFrame([(0, "a", base), (1, "a", 1), (2, "a", 0), (3, "a", 2), (4, "b", base + 1)], schemas.PAIR)
    got = {r.seq: r.reduced for r in reduce_running(df, "key", "value", lambda a, b: a + b, rows_per_block=1).collect()}
    assert got == {0: base, 1: base + 1, 2: base + 1, 3: base + 3, 4: base + 1}


def test_count_window_sum_with_null_values(spark):
    df = spark.createDataFrame([(i, "a", v) for i, v in enumerate([None, None, 5, None, None, None, 2])], schemas.PAIR)
    found = {(r.seq, r.n, r.total) for r in running.count_window_sum(df).collect()}
    assert found == {(1, 2, None), (3, 4, 5), (5, 6, None)}


def test_report_labels_are_parameters(spark):
    report = windows.window_report(clicks_df(spark, WINDOW_INPUT[:1]), "url", 10_000, 0, 1_000)
    line = windows.report_lines(report, labels=("wm=", "; window=", "; events=")).first().line
    assert line == ("wm=9223372036854775807; window=TimeWindow{start=1699784960000, end=1699784970000}; events="
                    "[Event{user='Andy', url='/home', timestamp=1699784965000}]")


def test_window_function_over_reports(spark, scratch):
    from rill.operators.udfs import apply_to_reports
    from rill.plans.custom import report_window
    from rill.streaming.windows import WindowedStream

    df = clicks_df(spark, WINDOW_INPUT)
    report = windows.window_report(df, "url", 10_000, 0, 1_000)
    lines = apply_to_reports(report, "url", report_window, "url string, window_start long, line string")
    assert sorted(tuple(r) for r in lines.collect()) == sorted(tuple(r) for r in windows.report_lines(report).collect())
    proc = WindowedStream(scratch, "url", 10_000, 0, 1_000, collect_events=True)
    for seq in range(len(WINDOW_INPUT)):  # one row per micro-batch, as typed input arrives
        proc(df.where(f"seq = {seq}"), seq)
    streamed = apply_to_reports(spark.read.parquet(proc.output_path), "url", report_window,
                                "url string, window_start long, line string")
    assert sorted(r.line for r in streamed.collect()) == sorted(PRINTED_REPORT)


def test_envelopes_with_text_around_them_or_odd_times(spark):
    from rill.operators import cdc

    source = '"source":{"db":"shop","table":"account","file":"f","pos":1,"row":%d,"ts_ms":"soon"}'
    good = '{"op":"c","ts_ms":1.5,"after":{"id":7},' + source + "}"
    values = [good % 1, good % 2 + " more", good % 3 + "," + good % 4, "[]", "", "7", '{"op":"c"}', None]
    feed = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    assert [(r.row, r.pk, r.ts_ms, r.commit_ms) for r in cdc.change_rows(feed).collect()] == [(1, 7, None, None)]
    reasons = {r.offset: r.reason for r in cdc.bad_envelopes(feed).collect()}
    assert reasons == {i: "invalid_json" for i in range(1, 6)} | {6: "invalid_change"}


def test_changes_of_a_table_that_was_empty_at_the_snapshot_are_kept(spark):
    from rill.operators import cdc

    changes = spark.createDataFrame([("d", "new", "f1", 1), ("d", "old", "f1", 1), ("d", "old", "f2", 9)],
                                    "db string, tbl string, file string, pos long")
    snapshot = spark.createDataFrame([("d", "old", "f2", 5), ("d", "old", "f2", 5)],
                                     "db string, tbl string, snapshot_file string, snapshot_pos long")
    found = cdc.changes_after_snapshot(changes, snapshot).collect()
    assert sorted((r.tbl, r.file) for r in found) == [("new", "f1"), ("old", "f2")]


@pytest.mark.parametrize("held_groups", [1, 100])
def test_accumulators_are_merged_per_group(spark, held_groups):
    from rill.operators.udfs import accumulate

    big = 2**60 + 1  # lost if it passed through a floating-point number
    rows = [(i, key, value) for i, (key, value) in enumerate(
        [("a", big), (None, 1), ("a", None), ("b", 2), (None, 3), ("a", 4), ("b", 2)] * 5)]
    df = spark.createDataFrame(rows, schemas.PAIR).repartition(3)
    found = accumulate(df, ["key"], ["value"], create=list, add=lambda acc, v: acc + [v], merge=lambda a, b: a + b,
                       result=lambda acc: sum(v or 0 for v in set(acc)), return_type="long", held_groups=held_groups)
    assert {r.key: r.result for r in found.collect()} == {"a": big + 4, "b": 2, None: 4} and found.count() == 3
    assert accumulate(df.limit(0), ["key"], ["value"], list, lambda a, v: a, lambda a, b: a, len).count() == 0
