"""In-memory collections as DataFrames, with their list position as arrival order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str,
              seq: str | None = "seq") -> DataFrame:
    """A DataFrame of literal rows; with ``seq``, a first column holding each row's
    0-based position, so that order-dependent jobs see the list order."""
    data = list(rows)
    if seq is None:
        return spark.createDataFrame(data, schema)
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    with_seq = T.StructType([T.StructField(seq, T.LongType(), False), *struct.fields])
    return spark.createDataFrame([(i, *row) for i, row in enumerate(data)], with_seq)


def from_values(spark: SparkSession, values: Iterable, value_type: str = "int", name: str = "value",
                seq: str | None = "seq") -> DataFrame:
    """A one-column DataFrame of literal values, with their list position."""
    return from_rows(spark, [(v,) for v in values], f"{name} {value_type}", seq)
