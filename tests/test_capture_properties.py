"""Change capture against Python replays, on generated feeds with copies that
arrive again out of order, and restarts at any offset with a longer table list."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rill import schemas
from rill.operators import cdc
from rill.streaming.capture import CaptureJob, LandedChanges

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
CHANGES = st.lists(st.tuples(st.sampled_from(["t", "u"]), st.integers(1, 4), st.sampled_from("cud")),
                   min_size=1, max_size=14)
SNAPSHOT_POS = {"t": ("bin.1", 1500), "u": ("bin.2", 1000)}


def build_feed(changes, redeliver):
    """Log positions rise with the list; every ``redeliver``-th change comes again at the end,
    and every other one of those was first delivered cut short (made-up broken envelopes)."""
    log = []
    for i, (tbl, pk, op) in enumerate(changes):
        file, pos = ("bin.1", 1000 + 100 * i) if i < len(changes) // 2 else ("bin.2", 1000 + 100 * i)
        image = {"id": pk, "v": f"{tbl}{i}"}
        env = {"before": None if op == "c" else image, "after": None if op == "d" else image, "op": op, "ts_ms": i,
               "source": {"db": "d", "table": tbl, "file": file, "pos": pos, "row": 0, "ts_ms": i}}
        log.append((tbl, pk, op, file, pos, json.dumps(env)))
    feed = [(offset, entry[5][:25] if redeliver and offset % redeliver == 0 and offset % 2 else entry[5])
            for offset, entry in enumerate(log)]
    copies = [entry[5] for i, entry in enumerate(log) if redeliver and i % redeliver == 0]
    feed += [(len(feed) + j, value) for j, value in enumerate(copies)]
    return log, feed


def snapshot_rows():
    return [("d", tbl, pk, json.dumps({"id": pk, "v": f"snap-{tbl}{pk}"}), f, p)
            for tbl, (f, p) in SNAPSHOT_POS.items() for pk in (1, 2)]


def expected_initial(log, tables):
    rows = [(tbl, pk, "r", f, p, 0) for (_, tbl, pk, _, f, p) in snapshot_rows() if tbl in tables]
    for tbl, pk, op, file, pos, _ in log:
        if tbl in tables and (file, pos) > SNAPSHOT_POS[tbl]:
            rows.append((tbl, pk, op, file, pos, 0))
    return Counter(rows)


@SETTINGS
@given(changes=CHANGES, redeliver=st.integers(0, 3), stop_fraction=st.floats(0, 1))
def test_restart_with_longer_table_list(spark, changes, redeliver, stop_fraction):
    log, feed = build_feed(changes, redeliver)
    feed_df = spark.createDataFrame(feed, schemas.FEED)
    snap_df = spark.createDataFrame(snapshot_rows(), schemas.SNAPSHOT)
    stop = int(stop_fraction * (len(feed) - 1))
    job = CaptureJob(spark, tempfile.mkdtemp(prefix="run-capture-"))
    job.run(snap_df, feed_df, "d", "d.t", "initial", stop_offset=stop)
    job.run(snap_df, feed_df, "d", "d.t,d.u", "initial")
    got = Counter((r.tbl, r.pk, r.op, r.file, r.pos, r.row) for r in job.output().collect())
    assert got == expected_initial(log, {"t", "u"})


@pytest.mark.parametrize("mode", ["initial", "latest"])
def test_tables_without_snapshot_rows_keep_their_changes(spark, mode):
    log, feed = build_feed([("t", 1, "c"), ("e", 1, "c"), ("f", 1, "c"), ("e", 1, "u"), ("f", 2, "c"), ("t", 1, "u")], 0)
    feed_df = spark.createDataFrame(feed, schemas.FEED)
    snap_df = spark.createDataFrame(snapshot_rows(), schemas.SNAPSHOT)
    job = CaptureJob(spark, tempfile.mkdtemp(prefix="run-capture-"))
    for tables, stop in (("d.t,d.e", 2), ("d.t,d.e,d.f", None)):
        job.run(snap_df, feed_df, "d", tables, mode, stop_offset=stop, start_file="bin.1", start_pos=4)
    got = Counter((r.tbl, r.file, r.pos) for r in job.output().collect() if r.tbl != "t")
    assert got == Counter((tbl, file, pos) for tbl, _, _, file, pos, _ in log if tbl != "t")


@SETTINGS
@given(changes=CHANGES, redeliver=st.integers(0, 3))
def test_current_state(spark, changes, redeliver):
    log, feed = build_feed(changes, redeliver)
    feed_df = spark.createDataFrame(feed, schemas.FEED)
    snap_df = spark.createDataFrame(snapshot_rows(), schemas.SNAPSHOT)
    state = {(tbl, pk): json.loads(row) for (_, tbl, pk, row, _, _) in snapshot_rows()}
    for tbl, pk, op, file, pos, value in log:
        if (file, pos) > SNAPSHOT_POS[tbl]:
            if op == "d":
                state.pop((tbl, pk), None)
            else:
                state[(tbl, pk)] = json.loads(value)["after"]
    got = {(r.tbl, r.pk): json.loads(r.row_json) for r in cdc.current_state(snap_df, feed_df, "d", r"d\..*").collect()}
    assert got == state


@pytest.mark.parametrize("size", [3, 8])
def test_changes_land_once_however_late_they_come_again(spark, scratch, size):
    log, feed = build_feed([("t", i % 3, "u") for i in range(12)], 2)
    land = LandedChanges(f"{scratch}/log")
    for batch_id, at in enumerate(range(0, len(feed), size)):
        batch = cdc.change_rows(spark.createDataFrame(feed[at:at + size], schemas.FEED))
        for _ in range(1 + batch_id % 2):  # every other batch is replayed
            land(batch, batch_id)
    land(cdc.change_rows(spark.createDataFrame([], schemas.FEED)), batch_id + 1)
    got = Counter((r.file, r.pos) for r in spark.read.parquet(land.path).collect())
    assert got == Counter((file, pos) for _, _, _, file, pos, _ in log)
    read = land.seen(spark, ["bin.2".encode().hex().upper()], batch_id + 2)
    assert {r.file for r in read.collect()} == {"bin.2"}
    assert all("62696E2E32" in path for path in read.inputFiles())
