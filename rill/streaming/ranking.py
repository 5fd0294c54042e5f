"""The most viewed pages in overlapping event-time windows, as clicks arrive.

Windows that overlap share their clicks, so clicks are counted once, in panes as
long as the windows' slide. A pane count also says from which window on it counts:
a late click is missing from the windows that had closed before it came. A window
is the sum of its panes.

Pane counts are landed once and never rewritten; a micro-batch writes counts of its
own clicks and reads the panes of the windows that it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.functions.time import bounded_watermark, window_end
from rill.operators.prefix import Measure, order_blocks, prefix_aggregate
from rill.streaming.order import check_order

PANES = "url string, pane_end long, first_end long, n long"


class TopPages:
    """A ``foreachBatch`` function that ranks the ``k`` most viewed pages of every window when it closes.

    Windows end at each multiple of ``slide_ms`` and last ``size_ms``, a multiple
    of it. A click without a timestamp is ignored; one without a page only moves
    the watermark. Output and pane counts are written under the batch id, so a
    batch that Spark replays replaces its own attempt.
    """

    def __init__(self, work_dir: str, size_ms: int = 3_600_000, slide_ms: int = 300_000, k: int = 10,
                 delay_ms: int = 1_000):
        if size_ms % slide_ms:
            raise ValueError("the window size must be a multiple of the slide")
        self.work_dir, self.size_ms, self.slide_ms, self.k, self.delay_ms = work_dir, size_ms, slide_ms, k, delay_ms

    @property
    def output_path(self) -> str:
        return f"{self.work_dir}/ranking"

    def pane_counts(self, clicks: DataFrame, seen: int | None) -> DataFrame:
        """Clicks per page and pane, by the first window that was open when they came.

        seen: the greatest timestamp of earlier micro-batches.
        """
        time = F.col("timestamp")
        scanned = prefix_aggregate(clicks, [], [F.col("seq")], [order_blocks(clicks, "seq").number()],
                                   [Measure("before", "max", time, exclusive=True)], bounded_blocks=True)
        watermark = bounded_watermark(F.greatest("before", F.lit(seen).cast("long")), self.delay_ms)
        pane_end = window_end(time, self.slide_ms)
        first_open = window_end(watermark + 1, self.slide_ms)  # a window has closed once the watermark reaches its end - 1
        counts = scanned.where("url is not null").select(
            "url", pane_end.alias("pane_end"), F.greatest(pane_end, first_open).alias("first_end"))
        return counts.where(F.col("first_end") < F.col("pane_end") + self.size_ms).groupBy(
            "url", "pane_end", "first_end").agg(F.count(F.lit(1)).alias("n"))

    def contenders(self, panes: DataFrame) -> DataFrame:
        """The pane counts without those of pages that can't be ranked in any window of the pane.

        Every window of a pane holds the pane's own ``k`` most viewed pages. To be
        ranked there, a page needs at least as many clicks as the last of these, in
        all panes that share a window with this one. Most pages are far below that.
        The limits are one row for each pane, however many clicks it has.
        """
        pane, reach = ["batch_id", "pane_end"], self.size_ms - self.slide_ms
        # In one micro-batch, a page has one count of the clicks that are in all windows of a pane.
        place = F.row_number().over(Window.partitionBy(*pane).orderBy(F.desc("n")))
        limits = panes.where("first_end = pane_end").select(*pane, "n", place.alias("place")).where(
            F.col("place") == self.k).select(*pane, F.col("n").alias("least"))
        around = F.sum("n").over(Window.partitionBy("url").orderBy("pane_end").rangeBetween(-reach, reach))
        return panes.withColumn("around", around).join(F.broadcast(limits), pane, "left").where(
            "least is null or around >= least").select(*panes.columns)

    def ranking(self, panes: DataFrame, after: int | None, upto: int) -> DataFrame:
        """The most viewed pages of the windows that end after ``after`` and by ``upto``."""
        slide, floor = self.slide_ms, lambda end: F.lit(end - end % self.slide_ms)
        last = F.least(F.col("pane_end") + (self.size_ms - slide), floor(upto))
        first = F.col("first_end") if after is None else F.greatest("first_end", floor(after + slide))
        ends = self.contenders(panes.where(first <= last)).select(
            "url", "n", F.explode(F.sequence(first, last, F.lit(slide).cast("long"))).alias("window_end"))
        counts = ends.groupBy("window_end", "url").agg(F.sum("n").alias("pv"))
        rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("pv"), "url"))
        return counts.withColumn("rank", rank).where(F.col("rank") <= self.k).select(
            (F.col("window_end") - self.size_ms).alias("window_start"), "window_end", "rank", "url", "pv")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.read.parquet(f"{self.work_dir}/clock/batch_id={batch_id - 1}").head()[0] if batch_id else None
        clicks = batch.where("timestamp is not null").select("seq", "url", "timestamp").persist()
        try:
            check_order(clicks, ["seq"], self.work_dir, batch_id)
            newest = clicks.agg(F.max("timestamp")).head()[0]
            now = max((t for t in (seen, newest) if t is not None), default=None)
            self.pane_counts(clicks, seen).write.mode("overwrite").parquet(f"{self.work_dir}/panes/batch_id={batch_id}")
        finally:
            clicks.unpersist()
        # A window has closed when its end is at or below the watermark + 1.
        closed_before, closed = (None if t is None else t - self.delay_ms for t in (seen, now))
        panes = spark.read.schema(f"{PANES}, batch_id int").parquet(f"{self.work_dir}/panes").where(
            F.col("batch_id") <= batch_id)
        if closed_before is not None:
            panes = panes.where(F.col("pane_end") > closed_before - self.size_ms)
        ranked = self.ranking(panes if closed is not None else panes.limit(0), closed_before, closed or 0)
        ranked.write.mode("overwrite").parquet(f"{self.output_path}/batch_id={batch_id}")
        spark.createDataFrame([(now,)], "newest long").write.mode("overwrite").parquet(
            f"{self.work_dir}/clock/batch_id={batch_id}")
