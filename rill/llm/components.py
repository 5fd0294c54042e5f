"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.session import fresh_dir


def components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) of every node but the smallest ones.

    links: two columns of integers; repeated links, both directions and links of
    a node to itself are allowed. Rounds alternate between linking a node's
    larger neighbours and its smaller ones to the smallest it knows, until every
    component is a star. Each round's links are written to the shared checkpoint
    folder, which cuts the lineage.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)

    def store(found: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        found.where("high > low").distinct().write.parquet(f"{folder}/{name}")
        stored = spark.read.schema("high long, low long").parquet(f"{folder}/{name}")
        return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).head())

    now, sign = store(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), "0")
    for number in range(1, max_rounds if sign[0] else 1):
        both = now.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            now.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).where("high > low").distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        before, (now, sign) = sign, store(
            small.unionByName(smallest.select("high", F.col("least").alias("low"))), str(number))
        if sign == before:
            break
    else:
        if sign[0]:
            raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component"))
