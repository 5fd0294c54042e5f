"""Carts that visitors leave behind, reported as soon as no later click can change the answer.

A cart is settled by the visitor's next step in time, to the cart again or to the
checkout, if that comes by the cart's deadline. Clicks arrive out of order, so a
step may come before the cart that it settles, and a cart is reported only once the
watermark has reached its deadline.

A step settles the earlier carts whose deadline is not before its own time and was
still ahead of the watermark when it came. Both say that the deadline is at least
some number, the step's ``reach``. So a cart is settled if the smallest ``reach`` of
the visitor's later steps is within its deadline: a running minimum from the newest
step back.

Steps are landed once and never rewritten. A micro-batch reads those of the earlier
ones that may still matter, so its work follows the clicks of the waiting time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.time import bounded_watermark
from rill.operators.prefix import ROWS_PER_BLOCK, Measure, key_blocks, order_blocks, prefix_aggregate
from rill.streaming.order import check_order

STEPS = "user string, seq long, timestamp long, is_cart boolean, reach long"
CLOCK = "newest long, recent array<struct<batch_id: long, newest: long>>"


class AbandonedCarts:
    """A ``foreachBatch`` function that reports each abandoned cart once: ``user``, ``cart_time``, ``deadline``.

    A click without a timestamp is ignored; one without a user only moves the
    watermark. A cart whose deadline the watermark has passed before it comes is
    dropped. Copies of a click count once. Output and steps are written under the
    batch id, so a batch that Spark replays replaces its own attempt.
    """

    def __init__(self, work_dir: str, cart: str = "/cart", checkout: str = "/checkout", wait_ms: int = 1_800_000,
                 delay_ms: int = 1_000, rows_per_block: int = ROWS_PER_BLOCK):
        self.work_dir, self.cart, self.checkout = work_dir, cart, checkout
        self.wait_ms, self.delay_ms, self.rows_per_block = wait_ms, delay_ms, rows_per_block

    @property
    def output_path(self) -> str:
        return f"{self.work_dir}/abandoned"

    def _steps_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/steps/batch_id={batch_id}"

    def steps(self, clicks: DataFrame, seen: int | None) -> DataFrame:
        """The clicks on the cart or the checkout that can still settle a cart or be one.

        seen: the greatest timestamp of earlier micro-batches.
        """
        time = F.col("timestamp")
        scanned = prefix_aggregate(clicks, [], [F.col("seq")], [order_blocks(clicks, "seq").number()],
                                   [Measure("before", "max", time, exclusive=True)], bounded_blocks=True)
        watermark = bounded_watermark(F.greatest("before", F.lit(seen).cast("long")), self.delay_ms)
        steps = scanned.where(F.col("user").isNotNull() & F.col("url").isin(self.cart, self.checkout)).select(
            "user", "seq", "timestamp", (F.col("url") == self.cart).alias("is_cart"),
            F.greatest(time, watermark + 1).alias("reach"))
        return steps.where(F.col("reach") <= time + self.wait_ms)

    def open_steps(self, steps: DataFrame, after: int | None, upto: int) -> DataFrame:
        """The steps, each once, that decide on carts with a deadline beyond the watermark ``after`` and within ``upto``."""
        deadline = F.col("timestamp") + self.wait_ms
        open_ = steps.where((F.col("reach") <= upto) & (F.lit(True) if after is None else deadline > after))
        return open_.groupBy("user", "timestamp", "seq", "is_cart").agg(F.min("reach").alias("reach"))

    def abandoned(self, steps: DataFrame, upto: int) -> DataFrame:
        """The carts that none of the open steps settles, with a deadline within the watermark ``upto``.

        steps: read several times, to find busy users and to cut them into blocks.
        """
        deadline = F.col("timestamp") + self.wait_ms
        once = steps.withColumn("back", -F.col("timestamp"))
        keyed = key_blocks(once, ["user"], order_blocks(once, "back", self.rows_per_block))
        settled = prefix_aggregate(keyed, ["user"], [F.col("back"), F.desc("seq")], [F.col("__blk")],
                                   [Measure("next_reach", "min", F.col("reach"), exclusive=True)],
                                   split=F.col("__split"))
        left = F.coalesce(F.col("next_reach") > deadline, F.lit(True))
        return settled.where(F.col("is_cart") & left & (deadline <= upto)).select(
            "user", F.col("timestamp").alias("cart_time"), deadline.alias("deadline"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, recent = (spark.read.parquet(f"{self.work_dir}/clock/batch_id={batch_id - 1}").head()
                        if batch_id else (None, []))
        clicks = batch.where("timestamp is not null").select("seq", "user", "url", "timestamp").persist()
        try:
            check_order(clicks, ["seq"], self.work_dir, batch_id)
            newest = clicks.agg(F.max("timestamp")).head()[0]
            now = max((t for t in (seen, newest) if t is not None), default=None)
            self.steps(clicks, seen).write.mode("overwrite").parquet(self._steps_path(batch_id))
        finally:
            clicks.unpersist()
        before, upto = (None if t is None else t - self.delay_ms - 1 for t in (seen, now))
        # No step is newer than the clock of its batch, so batches leave this list as their steps run out of time.
        recent = [(i, t) for i, t in recent if before is None or t + self.wait_ms > before]
        if now is not None:
            recent.append((batch_id, now))
        paths = [self._steps_path(i) for i, _ in recent] or [self._steps_path(batch_id)]
        upto = -1 << 62 if upto is None else upto
        steps = self.open_steps(spark.read.schema(STEPS).parquet(*paths), before, upto).persist()
        try:
            self.abandoned(steps, upto).write.mode("overwrite").parquet(f"{self.output_path}/batch_id={batch_id}")
        finally:
            steps.unpersist()
        spark.createDataFrame([(now, recent)], CLOCK).write.mode("overwrite").parquet(
            f"{self.work_dir}/clock/batch_id={batch_id}")
