"""JDBC sinks: plain appends into an existing database table.

There is no key and no upsert. A retried task re-sends its rows, so delivery
is at least once; with no failure the rows added equal the input exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1_000,
           max_connections: int | None = None) -> None:
    """Inserts every row of ``df`` into ``table``; nulls are written as NULL.

    ``max_connections`` caps the number of concurrent writers (partitions are
    coalesced down to it, without a shuffle) so the database is not flooded.
    """
    out = df.coalesce(max_connections) if max_connections else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.mode("append").jdbc(url, table, properties=props)


def append_stream(stream: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Appends each micro-batch of a stream to a database table (at least once)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append(batch, url, table, properties)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def declare_jdbc_table(spark: SparkSession, name: str, url: str, db_table: str, properties: dict | None = None) -> str:
    """Registers a database table in the catalog as ``name`` (``USING jdbc``), so
    that SQL can read it and ``INSERT INTO`` it. Returns the name."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    options = {"url": url, "dbtable": db_table, **(properties or {})}
    rendered = ", ".join(f"'{k}' '{_quote(v)}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING jdbc OPTIONS ({rendered})")
    return name


def _quote(text: str) -> str:
    return str(text).replace("\\", "\\\\").replace("'", "\\'")
