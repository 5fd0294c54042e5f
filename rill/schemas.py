"""Explicit schemas. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

CLICK_COLUMNS = ["seq", "user", "url", "timestamp", "proc_time"]

CLICK = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("proc_time", T.TimestampType()),
])

# One event as it appears inside window reports.
EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

CLICK_LINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

PAIR = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
])

VISIT = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("pv", T.IntegerType()),
])

VISIT_LINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FEED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

SNAPSHOT = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("pk", T.LongType()),
    T.StructField("row_json", T.StringType()),
    T.StructField("snapshot_file", T.StringType()),
    T.StructField("snapshot_pos", T.LongType()),
])

# Columns of a routed change row, shared by the change-capture jobs.
CHANGE_COLUMNS = ["db", "tbl", "pk", "op", "file", "pos", "row", "before", "after"]
