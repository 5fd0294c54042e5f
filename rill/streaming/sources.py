"""Stream sources: Parquet table folders, text folders, Kafka topics and sockets.

A file source keeps its progress in the query checkpoint, so a restarted
query resumes after the last committed file. Kafka keeps offsets in the
checkpoint too (the consumer group's committed offsets are not used by
Spark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# By default a file source ignores files a week older than its newest one.
NEVER_TOO_OLD = "36500d"


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams table ``name`` of a folder: ``<name>.parquet``, one file or a folder of part files.

    Part files may arrive over time. The pattern stands for that one name; a
    stream accepts a single file only by pattern.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they appear under a folder, subfolders included (``value``).

    Lines are split at U+000A only and one trailing carriage return is removed.
    """
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("maxFileAge", NEVER_TOO_OLD))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP peer. Not replayable, so only for demonstrations."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def kafka_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                  starting: str = "latest", extra: dict | None = None) -> dict:
    """Options of a Kafka subscription; ``starting`` is 'latest' or 'earliest'."""
    if starting not in ("latest", "earliest"):
        raise ValueError("starting must be 'latest' or 'earliest'")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": "true"}
    if group_id:
        opts["kafka.group.id"] = group_id
    opts.update(extra or {})
    return opts


def decode_messages(messages: DataFrame) -> DataFrame:
    """Kafka-shaped rows (partition, offset, value bytes) to (partition, offset, value text).

    The value is decoded as UTF-8; a tombstone (null value) stays null.
    """
    return messages.select(F.col("partition").cast("int").alias("partition"),
                           F.col("offset").cast("long").alias("offset"),
                           F.col("value").cast("string").alias("value"))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str | None = None,
                 starting: str = "latest", extra: dict | None = None) -> DataFrame:
    """Messages of one topic as (partition, offset, value text)."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(bootstrap_servers, topic, group_id, starting, extra).items():
        reader = reader.option(key, value)
    return decode_messages(reader.load())
