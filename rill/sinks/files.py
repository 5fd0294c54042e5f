"""File sinks: CSV tables declared in the catalog, and rolling text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Writer options for headerless CSV that round-trips through the visit parser:
# quote with '"', double inner quotes, write null as an empty field, never trim.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def _identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def declare_csv_table(spark: SparkSession, name: str, path: str, schema_ddl: str) -> str:
    """Registers a folder of headerless CSV files as a permanent catalog table ``name``.

    The table is external: dropping it leaves the files. Returns the name. For
    a table that lives only as long as the session, see ``declare_csv_view``.
    """
    options = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in CSV_OPTIONS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_identifier(name)} ({schema_ddl}) USING csv "
              f"OPTIONS ({options}) LOCATION '{_escape(path)}'")
    return name


# Options for CSV tables that Spark's own reader reads back: null has a sign of its own, as Spark would take an empty
# text for the sign of null otherwise.
TABLE_OPTIONS = {name: value for name, value in CSV_OPTIONS.items() if name != "emptyValue"} | {"nullValue": "\x1a"}


def declare_csv_view(spark: SparkSession, name: str, path: str, schema_ddl: str,
                     csv_options: dict[str, str] = CSV_OPTIONS) -> str:
    """Registers a folder of headerless CSV files as a temporary view ``name`` that
    SQL can read and ``INSERT INTO``, without adding anything to the catalog.

    The folder is created (by an empty append through Spark) if it does not
    exist yet. Returns the name.
    """
    spark.createDataFrame([], schema_ddl).write.mode("append").options(**csv_options).csv(path)
    options = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in {**csv_options, "path": path}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_identifier(name)} ({schema_ddl}) USING csv OPTIONS ({options})")
    return name


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r")


def append_to_table(df: DataFrame, table: str) -> None:
    """Plain append (no key, no upsert) of a DataFrame into a catalog table."""
    df.write.insertInto(_identifier(table), overwrite=False)


def write_text(df: DataFrame, path: str, column: str, partition_by: str | None = None,
               max_records_per_file: int | None = None) -> None:
    """Writes one column as UTF-8 lines (each ending in a newline), appending."""
    writer = df.select(column, *([partition_by] if partition_by else [])).write.mode("append").option(
        "lineSep", "\n")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
