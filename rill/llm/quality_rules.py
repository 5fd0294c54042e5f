"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each rule that failed. A policy is a named, versioned choice of
rules; applying it, or finding out what each of its rules costs, only needs bit
operations on the ledger and never the texts again.

All steps are built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5

# Each rule by its bit: the condition under which a document fails.
RULES = (
    ("too_few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("same_word_runs", "100 * n_same_next > 20 * n_words"),
    ("shouting", "10 * n_shouted > 3 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 25 * n_words"),
)
BITS = {name: 1 << bit for bit, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document passes when it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[rule] for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(BITS))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the measurements the rules use, for every document.

    A null or empty text has no words. Null and repeated ids are kept; other
    columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a projection of its own, so that no long array is computed twice.
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"))
    word = lambda i: F.get("words", i)
    rows = rows.select(
        "doc_id", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w, i: w == word(i - 1))).cast("long").alias("n_same_next"),
        F.size(F.filter("words", lambda w: (F.length(w) > 1) & (w == F.upper(w)) & (w != F.lower(w)))).cast("long")
        .alias("n_shouted"),
        F.when(F.size("words") > WINDOW_WORDS, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
            lambda i: F.xxhash64(*[word(i + k) for k in range(WINDOW_WORDS)]))).alias("grams"))
    # Windows whose hash occurs more than once, found by sorting; most texts have none and skip it.
    rows = rows.withColumn("grams", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.sort_array(F.transform("grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))))
    gram = lambda i: F.get("grams", i)["gram"]
    rows = rows.withColumn("grams", F.sort_array(F.transform(
        F.filter("grams", lambda row, i: F.coalesce(gram(i - 1) == row["gram"], F.lit(False))
                 | F.coalesce(gram(i + 1) == row["gram"], F.lit(False))), lambda row: row["at"])))
    # Each window adds the words up to the next one, and the last all of its own.
    covered = F.aggregate(F.transform("grams", lambda at, i: F.coalesce(
        F.least(F.get("grams", i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("grams")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, with one bit for each rule that it fails."""
    bits = [F.when(F.expr(condition), F.lit(BITS[name])).otherwise(0) for name, condition in RULES]
    return measure(docs, id_col, text_col).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``n_failed`` and ``n_only``, the documents that would pass without it.

    Rows with the same failure bits are counted first, so at most one row for
    each combination of rules is looked at again. An empty ledger yields zeros.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit")) for r in policy.rules]))
    found = (counts.select("failed", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))).alias("n_only")))
    names = spark.createDataFrame([(r,) for r in policy.rules], "rule string")
    return names.join(found, "rule", "left").fillna(0, ["n_failed", "n_only"])
