"""Every job that has reference SQL equals it, on the small tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

import compare
from conftest import data_dir
from rill.plans import clicks, custom, feed, pairs, words


def test_window_function_equals_report_text(spark):
    d = data_dir("sf0.001")
    con = compare.duck(d)
    missing, extra, _, _ = compare.diff(custom.custom_window_function(spark, d), con,
                                        custom.CUSTOM_WINDOW_FUNCTION_SQL)
    assert not missing and not extra


@pytest.mark.parametrize("name,sizing", [
    ("running_pv_per_user", {"rows_per_block": 37}),
    ("running_top_user", {"rows_per_block": 53}),
    ("count_window_pv", {"rows_per_block": 41}),
    ("running_pv_per_user", {"rows_per_block": 5000}),
    ("watermark_bounded_trace", {"rows_per_block": 29}),
    ("rows_behind_watermark", {"rows_per_block": 31}),
    ("late_rows_dropped", {"rows_per_block": 43}),
    ("tumbling_pv_per_user", {"rows_per_block": 47}),
    ("url_window_report", {"rows_per_block": 59}),
])
def test_many_blocks_equal_reference_sql(spark, name, sizing):
    """Small blocks force the multi-block scan (carry joined across blocks)."""
    d = data_dir("odd")
    con = compare.duck(d)
    missing, extra, _, _ = compare.diff(getattr(clicks, name)(spark, d, **sizing), con,
                                        getattr(clicks, f"{name.upper()}_SQL"))
    assert not missing and not extra


@pytest.mark.parametrize("name", ["running_sum_per_key", "running_min_per_key", "running_total"])
def test_many_blocks_pairs(spark, name):
    d = data_dir("odd")
    con = compare.duck(d)
    missing, extra, _, _ = compare.diff(getattr(pairs, name)(spark, d, rows_per_block=23), con,
                                        getattr(pairs, f"{name.upper()}_SQL"))
    assert not missing and not extra


def test_word_trace_small_blocks(spark):
    d = data_dir("odd")
    con = compare.duck(d)
    missing, extra, _, _ = compare.diff(words.bounded_word_count_trace(spark, d, lines_per_block=3,
                                                                       tokens_per_block=20), con,
                                        words.BOUNDED_WORD_COUNT_TRACE_SQL)
    assert not missing and not extra


def test_jdbc_job_selections(spark):
    """The row selections of the database jobs, on the tables that stand in for
    the source database table and the click stream."""
    from rill.plans import jdbc
    from rill.sources import tables

    d = data_dir("odd")
    con = compare.duck(d)
    visits = tables.visit_rows(spark, d)
    missing, extra, _, _ = compare.diff(jdbc.user_visits_by_sql(spark, visits, "svc-probe"), con,
                                        "SELECT \"user\", url, pv FROM visit_rows WHERE \"user\" = 'svc-probe'")
    assert not missing and not extra
    missing, extra, _, _ = compare.diff(jdbc.click_rows_for_export(tables.clicks(spark, d)), con,
                                        'SELECT "user" AS name, url FROM click_events')
    assert not missing and not extra


def test_click_lines_land_in_exactly_one_table(spark, tmp_path):
    d = data_dir("odd")
    good, bad = feed.land_click_lines(spark, d, str(tmp_path / "events"), str(tmp_path / "quarantine"))
    con = compare.duck(d)
    assert good + bad == con.execute("SELECT count(*) FROM click_lines").fetchone()[0]
    assert bad == con.execute("SELECT count(*) FROM (" + feed.BAD_CLICK_LINES_SQL + ")").fetchone()[0]
