"""How many people a page reached over any span of days, from daily summaries.

A day's visitors are kept as a HyperLogLog sketch per page. Sketches merge, so a
span of days is answered without the clicks, and a later run adds its own
summaries to the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14  # a standard error of 0.65%


def daily_summaries(clicks: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Views and a sketch of the visitors per page and UTC day; all unnamed visitors count as one."""
    visitor = F.coalesce(F.concat(F.lit("="), F.col("user")), F.lit("-"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("int(floor(timestamp / 86400000))"))
    return clicks.where("timestamp is not null").groupBy("url", day.alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg(visitor, sketch_bits).alias("visitors"))


def reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per page and day with a view: views and distinct visitors in the ``days`` days up to it.

    summaries: any number of rows per page and day, from one run or several.
    """
    merged = summaries.groupBy("url", "day").agg(F.sum("pv").alias("pv"), F.hll_union_agg("visitors").alias("visitors"))
    # Each day counts for itself and the days after it; those without a view of the page have no row of their own.
    spans = merged.select("url", "pv", "visitors", F.explode(F.sequence(
        "day", F.date_add("day", days - 1))).alias("day"), F.col("day").alias(
        "of"))
    return spans.groupBy("url", "day").agg(
        F.sum("pv").alias("pv"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("n_users"),
        F.max(F.col("of")).alias("last")).where("last = day").drop("last")
