"""Versions of captured rows and the account overview, over several runs."""

from __future__ import annotations

import time

import compare
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from rill.operators.history import RowHistory
from rill.plans import cdc
from test_streams import stage


@pytest.mark.parametrize("rows_per_block", [5, 100_000])
def test_history_grows_with_the_feed_and_reruns_add_nothing(spark, scratch, rows_per_block):
    d = data_dir("odd")
    snapshot, feed = (spark.read.parquet(f"{d}/{name}.parquet") for name in ("table_snapshot", "change_feed"))
    table = RowHistory(spark, scratch)
    # The second run brings changes that lie between those of the first.
    for part in (feed.where("pmod(offset, 3) = 1"), feed.where("pmod(offset, 3) <> 0"), feed):
        assert table.run(snapshot, part, rows_per_block=rows_per_block) > 0
    assert table.run(snapshot, feed) == 0
    con = compare.duck(d)
    missing, extra, _, _ = compare.diff(table.versions(), con, cdc.CDC_ROW_HISTORY_SQL, json_columns=["row_json"])
    assert not missing and not extra
    current = table.versions().where("is_current").select("db", "tbl", "pk", "row_json")
    missing, extra, _, _ = compare.diff(current, con, cdc.CDC_CURRENT_STATE_SQL, json_columns=["row_json"])
    assert not missing and not extra


@pytest.mark.parametrize("job", ["cdc_gap_audit", "order_account_as_of"])
def test_any_block_size(spark, job):
    d = data_dir("odd")
    missing, extra, _, _ = compare.diff(getattr(cdc, job)(spark, d, rows_per_block=3), compare.duck(d),
                                        getattr(cdc, f"{job.upper()}_SQL"), json_columns=["expected", "found"])
    assert not missing and not extra


@pytest.mark.parametrize("order", ["offset", "value"])  # by value, changes of one row come out of order
def test_overview_over_several_batches_and_a_restart(spark, scratch, order):
    d = data_dir("odd")
    stage("table_snapshot", d, f"{scratch}/in", 1, ["pk"])
    for start, upto in ((0, 2), (2, 4), (4, 4)):
        stage("change_feed", d, f"{scratch}/in", 4, [order], upto=upto, start=start)
        found = cdc.account_overview(spark, f"{scratch}/in", work_dir=f"{scratch}/work", max_files=1)
    missing, extra, _, _ = compare.diff(found, compare.duck(d), cdc.ACCOUNT_OVERVIEW_SQL)
    assert not missing and not extra
    assert found.select(F.count_distinct("account_id")).head()[0] == found.count()


def test_overview_compares_all_changed_rows_at_once(spark, scratch):
    """Forty thousand made-up accounts with an order each; a function call for every row took minutes."""
    position = "'mysql-bin.000001' AS snapshot_file, 4L AS snapshot_pos"
    for n in (10, 40_000):  # the first run only warms up
        rows = [f"""SELECT 'shop' AS db, '{tbl}' AS tbl, id AS pk, to_json(named_struct('id', id, {image})) AS row_json, {position}
                    FROM range({n})""" for tbl, image in (
            ("account", "'name', concat('n', id), 'tier', 'free'"), ("orders", "'account_id', id div 2, 'total_cents', id"))]
        spark.sql(" UNION ALL ".join(rows)).write.parquet(f"{scratch}/in{n}/table_snapshot.parquet")
        spark.createDataFrame([(0, None)], "offset long, value string").write.parquet(f"{scratch}/in{n}/change_feed.parquet")
        start = time.monotonic()
        found = cdc.account_overview(spark, f"{scratch}/in{n}", work_dir=f"{scratch}/work{n}")
        seconds = time.monotonic() - start
    assert seconds < 60
    assert found.agg(F.count("*"), F.sum("n_orders"), F.sum("total_cents")).head()[:] == (n, n, n * (n - 1) // 2)
    assert found.where("account_id = 7").head()[1:] == ("n7", "free", [], 2, 29)
