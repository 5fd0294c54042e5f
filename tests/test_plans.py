"""Physical-plan checks: filters and projections reach the scan, built-in jobs
run no Python, and running scans are partitioned by block, not funnelled
into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import data_dir
from rill.plans import cdc, clicks, feed, pairs, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(clicks.filter_user(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(user), EqualTo(user,svc-probe)]" in plan


def test_projection_prunes_the_scan(spark):
    plan = plan_of(clicks.map_user(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,user:string>" in plan


# Inputs larger than one block: the test tables have a few thousand rows, so a
# block of 100 rows makes them span many blocks, as large inputs do.
MANY_BLOCKS = {"rows_per_block": 100}


def test_running_total_is_scanned_per_block(spark):
    plan = plan_of(pairs.running_total(spark, data_dir("sf0.001"), **MANY_BLOCKS))
    assert "hashpartitioning(__blk0" in plan
    assert "BroadcastHashJoin" in plan


def test_hot_key_scan_is_split_by_block(spark):
    plan = plan_of(clicks.running_pv_per_user(spark, data_dir("sf0.001"), **MANY_BLOCKS))
    assert re.search(r"hashpartitioning\(__kv0#\d+, __kn0#\d+, __blk0#\d+L", plan)


def test_small_and_large_inputs_take_the_same_steps(spark):
    d = data_dir("sf0.001")
    moves = lambda plan: re.findall(r"^\(\d+\) (\w*Exchange|Window|HashAggregate)", plan, re.MULTILINE)
    for job in (pairs.running_total, pairs.running_sum_per_key):
        assert moves(plan_of(job(spark, d))) == moves(plan_of(job(spark, d, **MANY_BLOCKS)))


def test_hot_keys_are_found_without_a_shuffle_of_rows_by_key(spark):
    """With automatic broadcasts off, only counts are shuffled by user alone."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            clicks.running_pv_per_user(spark, data_dir("sf0.001"), **MANY_BLOCKS).explain(mode="simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = out.getvalue().splitlines()
    by_user = [i for i, line in enumerate(lines) if re.search(r"hashpartitioning\(user#\d+, \d+\)", line)]
    assert by_user and all("Aggregate" in lines[i + 1] for i in by_user)


FUNNEL_CHECKED = [
    (clicks, "running_pv_per_user", MANY_BLOCKS), (clicks, "running_top_user", MANY_BLOCKS),
    (clicks, "count_window_pv", MANY_BLOCKS), (clicks, "watermark_bounded_trace", MANY_BLOCKS),
    (clicks, "late_rows_dropped", MANY_BLOCKS), (clicks, "tumbling_pv_per_user", MANY_BLOCKS),
    (clicks, "late_data_audit", MANY_BLOCKS), (clicks, "url_window_report", MANY_BLOCKS),
    (clicks, "window_report_text", MANY_BLOCKS), (clicks, "key_by_user", {}),
    (pairs, "running_total", MANY_BLOCKS), (pairs, "running_sum_per_key", MANY_BLOCKS),
    (words, "bounded_word_count_trace", {"tokens_per_block": 100}), (feed, "click_lines_window_pv", MANY_BLOCKS),
    (cdc, "cdc_current_state", {}),
]


@pytest.mark.parametrize("module,name,sizing", FUNNEL_CHECKED, ids=[n for _, n, _ in FUNNEL_CHECKED])
def test_no_raw_rows_through_one_partition(spark, module, name, sizing):
    """For inputs larger than one block, a single-partition exchange may only
    carry an aggregate (a block summary), never the rows themselves."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(module, name)(spark, data_dir("sf0.001"), **sizing).explain(mode="simple")
    lines = out.getvalue().splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], lines[i + 1]
