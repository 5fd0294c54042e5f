"""Visits, ways through the site, and the reach of pages."""

from __future__ import annotations

import os
import random
from pathlib import Path

import compare
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from rill.operators import reach, sessions
from rill.plans import streams, visitors
from rill.streaming.carts import AbandonedCarts
from rill.streaming.ranking import PANES, TopPages
from test_streams import stage

CLICK = "seq long, user string, url string, timestamp long, proc_time timestamp"
CLICK_FIELDS = pa.schema([("seq", pa.int64()), ("user", pa.string()), ("url", pa.string()), ("timestamp", pa.int64()),
                          ("proc_time", pa.timestamp("us", "UTC"))])


@pytest.mark.parametrize("rows_per_block", [7, 60, 100_000])
@pytest.mark.parametrize("job", ["user_sessions", "page_flow"])
def test_any_block_size(spark, job, rows_per_block):
    d = data_dir("odd")
    found = getattr(visitors, job)(spark, d, rows_per_block=rows_per_block)
    missing, extra, _, _ = compare.diff(found, compare.duck(d), getattr(visitors, f"{job.upper()}_SQL"))
    assert not missing and not extra


def test_sessions_with_ties_and_exact_gaps(spark):
    times = [0, 0, 10, 20, 20, 31, 31, 31, 500]
    rows = [(i // 2, "a", f"/{i}", t, None) for i, t in enumerate(times)] + [(99, None, None, 5, None), (98, "b", "/", None, None)]
    clicks = spark.createDataFrame(rows, CLICK)
    for rows_per_block in (1, 3, 100):
        found = sessions.with_session(clicks, gap_ms=10, rows_per_block=rows_per_block).select(
            "user", "timestamp", "session_start").collect()
        assert sorted((r.user or "", r.timestamp, r.session_start) for r in found) == sorted(
            [("", 5, 5)] + [("a", t, 0 if t < 30 else 31 if t < 50 else 500) for t in times])


def test_summaries_of_parts_merge_to_the_whole():
    rng, summary = random.Random(1), sessions.VisitSummary
    clicks = [(t, seq, rng.choice(["/a", "/b", None])) for seq, t in enumerate(rng.choices(range(50), k=40))]

    def fold(some):
        acc = summary.create()
        for click in some:
            acc = summary.add(acc, *click)
        return acc

    for cut in range(len(clicks) + 1):
        assert summary.result(summary.merge(fold(clicks[:cut]), fold(clicks[cut:]))) == summary.result(fold(clicks))


def test_cleaning_again_removes_nothing(spark):
    clean = visitors.clean_clicks(spark, data_dir("odd"))
    again = visitors.deliveries_once(clean)
    assert again.count() == clean.count() and again.where("deliveries > 1").count() == 0


def test_reach_is_near_the_exact_numbers_in_one_run_or_several(spark, scratch):
    d = data_dir("sf0.01")
    exact = {(url, day): (pv, users) for url, day, pv, users in
             compare.duck(d).execute(visitors.EXACT_PAGE_REACH_SQL).fetchall()}
    clicks = spark.read.parquet(f"{d}/click_events.parquet")
    parts = [reach.daily_summaries(clicks.where(f"pmod(seq, 3) = {i}")) for i in range(3)]
    for found in (visitors.page_reach(spark, d), reach.reach(parts[0].unionByName(parts[1]).unionByName(parts[2]))):
        rows = found.collect()
        assert len(rows) == len(exact)
        for row in rows:
            pv, users = exact[row.url, row.day]
            assert row.pv == pv and abs(row.n_users - users) <= max(1, 0.05 * users)


def test_page_ranking_over_several_batches_and_a_restart(spark, scratch):
    d = data_dir("odd")
    for start, upto in ((0, 3), (3, 7)):
        stage("click_events", d, f"{scratch}/in", 7, ["seq"], upto=upto, start=start)
        found = streams.hot_pages_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    missing, extra, _, _ = compare.diff(found, compare.duck(d), streams.HOT_PAGES_STREAM_SQL)
    assert not missing and not extra


def test_page_ranking_with_rare_pages_ties_and_late_clicks(spark, scratch):
    """Few popular pages and many rare ones; compared with the rule written out."""
    rng, size, slide, k, delay = random.Random(3), 60, 20, 2, 15
    pages = [*["/a", "/b", "/c"] * 8, *map("/{}".format, range(12)), None]
    rows = [(seq, "u", rng.choice(pages), rng.choice([None, *[seq + rng.randrange(-70, 5)] * 9]), None)
            for seq in range(600)]
    rows = sorted(rows + rng.sample(rows, 40), key=lambda r: r[0])  # copies
    newest, counts = None, {}
    for _, _, url, t, _ in rows:
        if t is None:
            continue
        for end in range(t - t % slide + slide, t - t % slide + size + slide, slide):
            if url and (newest is None or end - 1 > newest - delay - 1):
                counts.setdefault(end, {}).setdefault(url, 0)
                counts[end][url] += 1
        newest = t if newest is None else max(newest, t)
    expected = [(end - size, end, place, url, -pv) for end, by_url in counts.items() if end <= newest - delay
                for place, (pv, url) in enumerate(sorted((-n, url) for url, n in by_url.items())[:k], 1)]
    folder = Path(scratch, "in", "click_events.parquet")
    folder.mkdir(parents=True)
    for part, (start, stop) in enumerate([(0, 300), (300, 310), (310, 640)]):
        table = pa.Table.from_pylist([dict(zip(CLICK_FIELDS.names, row)) for row in rows[start:stop]], CLICK_FIELDS)
        pq.write_table(table, folder / f"{part}.parquet")
        os.utime(folder / f"{part}.parquet", (part + 1, part + 1))
    found = streams.hot_pages_stream(spark, f"{scratch}/in", work_dir=f"{scratch}/work", size_ms=size, slide_ms=slide,
                                     k=k, delay_ms=delay, max_files=1)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_pages_that_cannot_be_ranked_are_not_counted_for_every_window(spark):
    busy = [(url, end, end, n, 0) for end in range(10, 200, 10) for url, n in (("/a", 90), ("/b", 80), ("/tie", 80))]
    rare = [(f"/{i}", end, end, 1, 0) for i in range(50) for end in (50, 60, 150)]
    alone = [("/night", 900, 900, 1, 0), ("/late", 50, 60, 70, 0), ("/late", 60, 70, 10, 0)]
    panes = spark.createDataFrame(busy + rare + alone, f"{PANES}, batch_id int")
    kept = TopPages("", size_ms=30, slide_ms=10, k=2).contenders(panes)
    assert {r.url for r in kept.collect()} == {"/a", "/b", "/tie", "/night", "/late"}


@pytest.mark.parametrize("rows_per_block", [5, 100_000])
def test_abandoned_carts_over_several_batches_and_a_restart(spark, scratch, rows_per_block):
    """Short waits and few users, so that carts, returns and late clicks meet; compared with the rule written out."""
    rng = random.Random(rows_per_block)
    rows = [(seq, rng.choice(["a", "a", "b", None]), rng.choice(["/cart", "/cart", "/checkout", "/", None]),
             rng.choice([None, *[seq * 10 + rng.randrange(-120, 40)] * 9]), None) for seq in range(300)]
    rows += rng.sample(rows, 20)  # copies
    rows.sort(key=lambda r: r[0])
    wait, delay, newest, steps = 60, 15, None, {}
    for seq, user, url, t, _ in rows:
        if t is None:
            continue
        if user and url in ("/cart", "/checkout"):
            steps.setdefault((user, t, seq, url), -10**9 if newest is None else newest - delay - 1)
        newest = t if newest is None else max(newest, t)
    expected = sorted(
        (user, t, t + wait) for (user, t, seq, url), came in steps.items()
        if url == "/cart" and came < t + wait <= newest - delay - 1 and not any(
            u == user and (t, seq) < (t2, s2) and t2 <= t + wait and c2 < t + wait
            for (u, t2, s2, _), c2 in steps.items()))
    assert expected
    folder = Path(scratch, "in", "click_events.parquet")
    folder.mkdir(parents=True)
    for part, (start, stop) in enumerate([(0, 1), (1, 90), (90, 91), (91, 220), (220, 320)]):
        table = pa.Table.from_pylist([dict(zip(CLICK_FIELDS.names, row)) for row in rows[start:stop]], CLICK_FIELDS)
        path = folder / f"{part}.parquet"
        pq.write_table(table, path)
        os.utime(path, (part + 1, part + 1))
        if part in (2, 4):
            found = streams.abandoned_carts(spark, f"{scratch}/in", work_dir=f"{scratch}/work", wait_ms=wait,
                                            delay_ms=delay, max_files=1, rows_per_block=rows_per_block)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_open_cart_steps_are_worked_out_once(spark, scratch, monkeypatch):
    """The search for abandoned carts reads the open steps several times."""
    kept, abandoned = [], AbandonedCarts.abandoned

    def spy(self, steps, *limits):
        kept.append(steps.is_cached)
        return abandoned(self, steps, *limits)

    monkeypatch.setattr(AbandonedCarts, "abandoned", spy)
    stage("click_events", data_dir("odd"), f"{scratch}/in", 2, ["seq"])
    streams.abandoned_carts(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    assert kept == [True, True]
