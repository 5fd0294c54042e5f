"""The order of a stream's rows from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_order(batch: DataFrame, order: list[str], work_dir: str, batch_id: int) -> None:
    """Raises an error if a micro-batch starts before the place where the earlier ones ended.

    Running values and watermarks would be wrong from there on. The place is the
    greatest value of the ``order`` columns; an equal one is a copy and passes.
    It is kept in ``<work_dir>/order/v=N``, so that a replayed batch is compared
    with the batch before it. Rows with a null place are left out.
    """
    spark, place = batch.sparkSession, F.struct(*order)
    span = batch.where(" AND ".join(f"`{c}` IS NOT NULL" for c in order)).agg(
        F.min(place).alias("first"), F.max(place).alias("last"))
    first, last = span.first()
    before = spark.read.parquet(f"{work_dir}/order/v={batch_id - 1}").first()["last"] if batch_id > 0 else None
    if first is not None and before is not None and tuple(first) < tuple(before):
        raise ValueError(f"micro-batch {batch_id} starts at {tuple(first)}, before {tuple(before)}, where the earlier "
                         f"ones ended: the input must arrive in the order of {', '.join(order)}")
    spark.createDataFrame([(last if last is not None else before,)], T.StructType([span.schema["last"]])).write.mode(
        "overwrite").parquet(f"{work_dir}/order/v={batch_id}")
