"""Readers for the Parquet tables the jobs consume.

Every reader returns a lazy DataFrame; callers select the columns they need so
that Catalyst prunes the scan (``ReadSchema``) and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, by name (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed click stream: seq, user, url, timestamp (event ms), proc_time."""
    return read_table(spark, data_dir, "click_events").select(*schemas.CLICK_COLUMNS)


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw click feed: partition, offset, arrival, key, value."""
    return read_table(spark, data_dir, "click_lines")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the word files: line_id, file, line_no, value."""
    return read_table(spark, data_dir, "text_lines")


def pair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed numeric tuples in arrival order: seq, key, value."""
    return read_table(spark, data_dir, "pair_stream")


def visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the headerless visit CSV files: file, line_no, line."""
    return read_table(spark, data_dir, "visit_files")


def visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database visit table: user, url, pv."""
    return read_table(spark, data_dir, "visit_rows")


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-capture envelopes in feed order: offset, value."""
    return read_table(spark, data_dir, "change_feed")


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistent snapshot of the captured tables with its log position."""
    return read_table(spark, data_dir, "table_snapshot")


def with_event_time(df: DataFrame, millis_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Adds the event time as a TIMESTAMP taken from an epoch-milliseconds column."""
    return df.withColumn(out, F.timestamp_millis(F.col(millis_col)))
