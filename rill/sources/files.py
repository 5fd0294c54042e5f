"""Text file sources: local or distributed file system paths.

Lines are split at U+000A only; one carriage return just before a line end
is removed. (Spark's default text reader would also split at a lone CR.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row (``value``) per line of every text file under ``path``.

    ``path`` may be any file system URI Spark can read (``file://``,
    ``hdfs://``, object stores). Files are split across tasks by size.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
           .text(path))
    return raw.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_lines_with_file(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines with the path of the file they came from (``file``, ``value``)."""
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
           .text(path))
    return raw.select(F.input_file_name().alias("file"), F.regexp_replace("value", "\r\\z", "").alias("value"))
