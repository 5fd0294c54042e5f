"""Jobs between the click and visit data and external database tables.

Connection URL, table names and login are parameters; nothing is
hard-coded. The row selection of each job is its own function so that it
can be used and checked without a database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.sinks import jdbc as jdbc_sink
from rill.sources import jdbc as jdbc_source
from rill.sources import tables


def user_visits_by_sql(spark: SparkSession, visits: DataFrame, user: str) -> DataFrame:
    """One user's visit rows, selected by SQL over a temporary view with the user
    bound as a parameter; values, nulls and repeats are kept as they are."""
    view = f"visits_{uuid.uuid4().hex[:8]}"
    visits.createOrReplaceTempView(view)
    return spark.sql(f"SELECT v.user, v.url, v.pv FROM {view} v WHERE v.user = :user", args={"user": user})


def jdbc_filter_copy(spark: SparkSession, url: str, source_table: str, target_table: str,
                     user: str = "svc-probe", properties: dict | None = None) -> DataFrame:
    """Copies one user's rows from a database visit table into another table.

    The filter is pushed to the source database; every run appends again.
    Returns the rows appended.
    """
    source = jdbc_source.read_table(spark, url, source_table, properties)
    selected = user_visits_by_sql(spark, source, user)
    jdbc_sink.append(selected, url, target_table, properties)
    return selected


def click_rows_for_export(clicks: DataFrame) -> DataFrame:
    """Clicks as (name, url) rows for the export table; repeats and nulls kept."""
    return clicks.select(F.col("user").alias("name"), F.col("url"))


def click_jdbc_export(spark: SparkSession, data_dir: str, url: str, table: str,
                      properties: dict | None = None) -> DataFrame:
    """Inserts each click's user (as name) and URL into an external table."""
    rows = click_rows_for_export(tables.clicks(spark, data_dir))
    jdbc_sink.append(rows, url, table, properties)
    return rows
