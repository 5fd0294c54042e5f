"""JDBC sources. Connection URL, table and login are always parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """A bounded scan of a database table.

    Filters and column selections on the result are pushed to the database.
    For large tables pass a numeric ``partition_column`` with bounds so that
    ``num_partitions`` tasks read disjoint ranges in parallel instead of one
    task reading the whole table.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
