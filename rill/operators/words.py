"""Word counts: tokens, final counts and the per-token running count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.functions.text import split_words
from rill.operators.prefix import ROWS_PER_BLOCK, Measure, prefix_aggregate

# Lines per block of the per-token running count: a block is a run of lines of
# one file, so the hot words of a long file are spread over many tasks.
LINES_PER_BLOCK = 4096


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the line."""
    keep = keep if keep is not None else [c for c in lines.columns if c != value]
    return lines.select(*keep, F.posexplode(split_words(F.col(value))).alias("pos", "word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Final occurrences per word; combined map-side, so hot words are cheap."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_counts(tokens: DataFrame, lines_per_block: int = LINES_PER_BLOCK,
                        tokens_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Count of each word at every token, in (file, line_no, pos) order.

    Words with more than ``tokens_per_block`` tokens are scanned in blocks of
    ``lines_per_block`` lines of a file, which are contiguous in that order,
    so a frequent word is spread over many tasks; other words are one block.
    """
    hot = (tokens.groupBy("word").agg(F.count(F.lit(1)).alias("__n"))
           .where(F.col("__n") > F.lit(tokens_per_block)).select(F.col("word").alias("__hot")))
    staged = tokens.join(hot, tokens["word"] == hot["__hot"], "left")
    split = F.col("__hot").isNotNull()
    blocks = [F.when(split, F.col("file")).otherwise(F.lit("")),
              F.when(split, F.floor(F.col("line_no") / F.lit(lines_per_block))).otherwise(F.lit(0)).cast("long")]
    order = [F.col("file"), F.col("line_no"), F.col("pos")]
    scanned = prefix_aggregate(staged, ["word"], order, blocks, [Measure("n", "count", F.lit(1))], split=split)
    return scanned.drop("__hot")


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """For each file the ``k`` words that set it apart: frequent there, and found in few other files.

    A word's score is n * ln(files / files with the word), with n its occurrences
    in the file. Words in every file score 0 and are left out; ties go to the
    smaller word.
    """
    counts = tokenize(lines).where("word <> ''").groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    files = lines.agg(F.count_distinct("file")).head()[0]
    score = F.round(F.col("n") * F.ln(F.lit(float(files)) / F.col("n_files")), 6)
    scored = counts.join(spread.where(F.col("n_files") < files), "word").withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "file", "rank", "word", "n", "n_files", "score")
