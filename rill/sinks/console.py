"""Console sinks: printing rows of a table or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_table(df: DataFrame, rows: int = 20) -> None:
    """Prints a query result as a table, values in full."""
    df.show(rows, truncate=False)


def print_stream(stream: DataFrame, output_mode: str = "append", checkpoint: str | None = None,
                 rows: int = 20) -> StreamingQuery:
    """Prints every micro-batch of a stream to the console."""
    writer = stream.writeStream.format("console").outputMode(output_mode).option("truncate", "false").option(
        "numRows", str(rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
