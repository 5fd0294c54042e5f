"""Order-dependent operators against plain Python replays of the same rules, on
generated click streams with copies, null users, null times and late rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rill import schemas
from rill.operators import running, windows
from rill.operators.watermarks import watermark_trace

USERS = st.sampled_from(["a", "b", "c", None])
TIMES = st.one_of(st.none(), st.integers(min_value=0, max_value=60_000))
EVENTS = st.lists(st.tuples(USERS, TIMES, st.integers(min_value=0, max_value=2)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expand(events):
    """Rows in arrival order; the third field says how many extra copies (same seq) follow."""
    rows = []
    for i, (user, t, copies) in enumerate(events):
        rows.extend([(i * 10, user, "/u" if i % 2 else "/v", t)] * (1 + (copies if i % 3 == 0 else 0)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(s, u, url, t, None) for s, u, url, t in rows], schemas.CLICK)


def replay(rows, size, offset, delay):
    """Watermarks, late flags and window counts by the per-row rules."""
    high, trace, kept = None, [], Counter()
    for seq, user, _url, t in rows:
        if t is None:
            continue
        before = None if high is None else high - delay - 1
        high = t if high is None else max(high, t)
        start = t - (t - offset) % size
        dropped = before is not None and start + size - 1 <= before
        trace.append((seq, before, high - delay - 1, dropped))
        if not dropped:
            kept[(user, start)] += 1
    return trace, kept


@SETTINGS
@given(events=EVENTS, rows_per_block=st.integers(min_value=1, max_value=6))
def test_running_count_and_leader(spark, events, rows_per_block):
    rows = expand(events)
    df = frame(spark, rows)
    counts, seen = defaultdict(int), []
    best = None
    for seq, user, _url, _t in rows:
        counts[user] += 1
        seen.append((seq, user, counts[user]))
        if best is None or not best[0] > counts[user]:
            best = (counts[user], user)
        seen[-1] = seen[-1] + best
    got_counts = Counter((r.seq, r.user, r.pv) for r in
                         running.running_count(df, rows_per_block=rows_per_block).collect())
    assert got_counts == Counter((s, u, n) for s, u, n, _, _ in seen)
    got_lead = Counter((r.seq, r.user, r.pv) for r in
                       running.running_leader(df, rows_per_block=rows_per_block).collect())
    assert got_lead == Counter((s, lu, lp) for s, _, _, lp, lu in seen)


@SETTINGS
@given(events=EVENTS, rows_per_block=st.integers(min_value=1, max_value=6),
       offset=st.sampled_from([0, 1000, 2500]), delay=st.sampled_from([0, 1000, 7000]))
def test_watermarks_late_rows_and_windows(spark, events, rows_per_block, offset, delay):
    rows = expand(events)
    df = frame(spark, rows)
    trace, kept = replay(rows, 10_000, offset, delay)
    got = Counter((r.seq, r.wm_before, r.wm_after) for r in
                  watermark_trace(df, delay, rows_per_block=rows_per_block).collect())
    assert got == Counter((s, b, a) for s, b, a, _ in trace)
    late = Counter(r.seq for r in windows.late_rows(df, 10_000, offset, delay, rows_per_block=rows_per_block)
                   .collect())
    assert late == Counter(s for s, _, _, d in trace if d)
    counts = {(r.user, r.window_start): r.pv for r in
              windows.tumbling_counts(df, "user", 10_000, offset, delay, rows_per_block=rows_per_block).collect()}
    assert counts == dict(kept)


@SETTINGS
@given(events=EVENTS)
def test_firing_watermarks(spark, events):
    rows = expand(events)
    df = frame(spark, rows)
    trace, _ = replay(rows, 10_000, 0, 1000)
    afters = [a for _, _, a, _ in trace]
    report = windows.window_report(df, "url", 10_000, 0, 1000).collect()
    for r in report:
        reached = [a for a in afters if a >= r.window_end - 1]
        assert r.watermark == (min(reached) if reached else 9223372036854775807)
