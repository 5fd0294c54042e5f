"""Word-count jobs over the lines of word files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rill.operators import words
from rill.sources import files, tables


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into positioned tokens (line_id, pos, word)."""
    return words.tokenize(tables.text_lines(spark, data_dir).select("line_id", "value"))


# Token rules in DuckDB: split on U+0020 after dropping trailing spaces; an empty
# line is one empty token and a line of only spaces has none.
_TOKENS_SQL = """
arrays AS (
  SELECT line_id, file, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines
), tokens AS (
  SELECT line_id, file, line_no, CAST(unnest(range(len(words))) AS INTEGER) AS pos, unnest(words) AS word
  FROM arrays
)"""

TOKENIZE_LINES_SQL = "WITH " + _TOKENS_SQL + "\nSELECT line_id, pos, word FROM tokens"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    lines = tables.text_lines(spark, data_dir).select("value")
    return words.word_counts(words.tokenize(lines, keep=[]))


def word_count_files(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """The batch job over word files: reads every text file under ``input_path``
    (any Spark file system) line by line, counts the words and writes the
    counts as a table at ``output_path`` (the write fails if it exists).
    Returns the written table."""
    counts = words.word_counts(words.tokenize(files.read_lines(spark, input_path), keep=[]))
    counts.write.format(fmt).mode("errorifexists").save(output_path)
    return spark.read.format(fmt).load(output_path)


BATCH_WORD_COUNT_SQL = "WITH " + _TOKENS_SQL + "\nSELECT word, count(*) AS n FROM tokens GROUP BY word"


def bounded_word_count_trace(spark: SparkSession, data_dir: str, lines_per_block: int = words.LINES_PER_BLOCK,
                             tokens_per_block: int = words.ROWS_PER_BLOCK) -> DataFrame:
    """Running count of each word at every token, in (file, line_no, pos) order."""
    lines = tables.text_lines(spark, data_dir).select("file", "line_no", "value")
    traced = words.running_word_counts(words.tokenize(lines), lines_per_block, tokens_per_block)
    return traced.select("file", "line_no", "pos", "word", "n")


BOUNDED_WORD_COUNT_TRACE_SQL = "WITH " + _TOKENS_SQL + """
SELECT file, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY file, line_no, pos) AS n
FROM tokens
"""


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten words that set each word file apart from the others."""
    return words.file_keywords(tables.text_lines(spark, data_dir), k)


FILE_KEYWORDS_SQL = "WITH " + _TOKENS_SQL + """, counts AS (
  SELECT file, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY file, word
), scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_files, (SELECT count(DISTINCT file) FROM text_lines) AS files FROM counts
), ranked AS (
  SELECT *, round(n * ln(files / n_files::DOUBLE), 6) AS score FROM scored WHERE n_files < files
)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS "rank", word, n, n_files, score
FROM ranked QUALIFY "rank" <= 10
"""
