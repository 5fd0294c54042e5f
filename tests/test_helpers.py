"""Smaller building blocks: user functions against their built-in twins, file
helpers by round trip, console output and the catalog CSV table."""

from __future__ import annotations

import os
from collections import Counter

from conftest import data_dir
from rill import schemas
from rill.operators import transforms, udfs
from rill.plans.custom import is_user, user_of
from rill.sinks import console
from rill.sinks import files as file_sinks
from rill.sources import files as file_sources
from rill.sources import tables


def test_map_and_filter_functions_equal_built_ins(spark):
    clicks = tables.clicks(spark, data_dir("odd"))
    mapped = udfs.map_column(clicks, user_of, "string", ["user"], "user", keep=["seq"])
    assert Counter(tuple(r) for r in mapped.collect()) == Counter(
        tuple(r) for r in transforms.map_user(clicks).collect())
    kept = udfs.filter_rows(clicks, is_user("svc-probe"), ["user"]).select("seq", "user", "url")
    assert Counter(tuple(r) for r in kept.collect()) == Counter(
        tuple(r) for r in transforms.filter_user(clicks, "svc-probe").select("seq", "user", "url").collect())


def test_pairs_and_values(spark):
    clicks = tables.clicks(spark, data_dir("sf0.001"))
    pairs = transforms.map_pair(clicks)
    assert pairs.columns == ["user", "one"] and pairs.where("one <> 1").count() == 0
    values = transforms.map_value(tables.pair_stream(spark, data_dir("sf0.001")))
    assert values.schema["value"].dataType.simpleString() == "bigint"


def test_event_time_column(spark):
    df = spark.createDataFrame([(1699784965000,), (None,)], "timestamp long")
    rows = tables.with_event_time(df).selectExpr("unix_millis(event_time) AS ms").collect()
    assert [r.ms for r in rows] == [1699784965000, None]


def test_text_round_trip_by_bucket(spark, scratch):
    lines = spark.createDataFrame([("a\rb", "x"), ("", "x"), ("c ", "y"), ("d\r", "y")], "line string, bucket string")
    file_sinks.write_text(lines, f"{scratch}/text", "line", partition_by="bucket", max_records_per_file=1)
    assert sorted(d for d in os.listdir(f"{scratch}/text") if d.startswith("bucket=")) == ["bucket=x", "bucket=y"]
    back = file_sources.read_lines_with_file(spark, f"{scratch}/text")
    assert Counter(r.value for r in back.collect()) == Counter(["a\rb", "", "c ", "d"])
    assert all(r.file.endswith(".txt") for r in back.collect())


def test_console_table(spark, capsys):
    console.print_table(spark.createDataFrame([("a long value that is not cut short at twenty",)], "v string"))
    assert "a long value that is not cut short at twenty" in capsys.readouterr().out


def test_catalog_csv_table(spark, scratch):
    name = file_sinks.declare_csv_table(spark, "visits_test_table", f"{scratch}/csv", "user STRING, url STRING, pv INT")
    try:
        # Made-up visit rows with a comma, a quote and nulls.
        rows = spark.createDataFrame([("a,b", '/q"x', None), (None, "/u", 3)], schemas.VISIT)
        file_sinks.append_to_table(rows, name)
        file_sinks.append_to_table(rows, name)
        back = Counter(tuple(r) for r in spark.table(name).collect())
        assert back == Counter({("a,b", '/q"x', None): 2, (None, "/u", 3): 2})
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_command_line_runner(spark, scratch, capsys):
    import pytest

    from rill.__main__ import main

    d = data_dir("sf0.001")
    expected = transforms.filter_user(tables.clicks(spark, d), "guest").count()
    main(["clicks.filter_user", d, "--param", "user=guest", "--out", f"{scratch}/guest"])
    assert spark.read.parquet(f"{scratch}/guest").count() == expected
    with pytest.raises(Exception):
        main(["clicks.filter_user", d, "--out", f"{scratch}/guest"])
    main(["clicks.filter_user", d, "--param", "user=guest", "--out", f"{scratch}/guest", "--mode", "append"])
    assert spark.read.parquet(f"{scratch}/guest").count() == 2 * expected
    main(["pairs.running_total", d, "--show", "2"])
    assert "total" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["nosuch.job", d])
    with pytest.raises(SystemExit):
        main(["clicks._private", d])
