"""Stream sinks with exactly-once output and helpers to run a bounded stream.

``changelog`` writes each micro-batch to its own ``batch_id=N`` folder with
overwrite, so a batch that Spark replays after a failure replaces its own
earlier attempt instead of adding to it. Readers take the latest row per key
by batch id. This is the update-mode counterpart of an upsert table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress


def start(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "update", trigger: dict | None = None, fmt: str | None = None,
          path: str | None = None, partition_by: list[str] | None = None,
          options: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Starts a streaming query with a checkpoint; ``trigger`` defaults to a
    bounded run over what is available now.

    Every micro-batch opens and commits all partitions of the state, even empty
    ones. ``state_partitions`` sets their number for a stream of many small
    micro-batches; by default it is the session's number of shuffle partitions.
    A stream keeps the number of its first start.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt or "parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    conf = stream.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        # The query copies the session's settings when it starts.
        return writer.start(path) if path and sink is None else writer.start()
    finally:
        if state_partitions is not None:
            conf.set("spark.sql.shuffle.partitions", usual)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Waits until the query ends: a bounded (available-now) one has then processed everything.

    There is no time limit; a continuous query runs until it is stopped. A
    failed query raises.
    """
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def watch_to_end(query: StreamingQuery) -> list[StreamingQueryProgress]:
    """Like ``run_to_end``, and returns the progress of every micro-batch.

    A query keeps only its latest reports, so they are gathered while it runs.
    """
    reports: dict[int, StreamingQueryProgress] = {}
    running = True
    while running:
        running = not query.awaitTermination(1)
        reports.update({report.batchId: report for report in query.recentProgress})
    run_to_end(query)
    return list(reports.values())


def is_new(spark: SparkSession, path: str) -> bool:
    """Whether no stream has written to a folder yet."""
    try:
        spark.read.text(path)
    except AnalysisException:
        return True
    return False


def changelog(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands each batch under ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], base: str | None = None) -> DataFrame:
    """The newest row per key of a changelog (the current state).

    An arg-max over the batch id per key, combined map-side before the shuffle.
    With ``base`` (written by ``compact_changelog``) only the batches after the
    one the base covers are read from the changelog.
    """
    log = spark.read.parquet(path)
    if base is not None:
        compacted = spark.read.parquet(base)
        upto = compacted.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = compacted.unionByName(log.where(F.col("batch_id") > F.lit(upto)))
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *rest)).alias("__n")
    grouped = log.groupBy(*keys).agg(newest) if keys else log.agg(newest)
    return grouped.select(*keys, *[F.col(f"__n.{c}").alias(c) for c in rest])


def compact_changelog(spark: SparkSession, path: str, keys: list[str], base: str,
                      previous_base: str | None = None) -> int:
    """Writes the newest row per key of a changelog, up to its latest batch, to
    the new folder ``base`` (the write fails if it exists), and returns that
    batch id. Every row carries the covered batch id, so ``latest_per_key``
    with ``base`` reads only later batches. Nothing is deleted.
    """
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    state = latest_per_key(spark, path, keys, previous_base)
    state.withColumn("batch_id", F.lit(upto).cast("int")).write.mode("errorifexists").parquet(base)
    return upto
