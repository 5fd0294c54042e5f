"""The operators applied to the standard tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import bpe, manifest, packing, pii, quality_model, quality_rules, simhash, suffix_dedup, token_store, \
    url_filter, vector_dedup, whitening, word_bpe
from rill.session import fresh_dir
from rill.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with byte-level BPE and decoded again."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of every document to an indexed store and reads each document back by its key."""
    docs, uri = read_table(spark, data_dir, "documents"), fresh_dir(spark, "token-store")
    token_store.write_store(docs, uri, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_documents(spark, uri, docs.select("doc_id"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the token ids of every document into sequences of at most 1024."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links vectors of equal label with a cosine of 0.93 or more, and names each group by its smallest id."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in every document."""
    return pii.find_personal_data(read_table(spark, data_dir, "documents"))


HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, false)"
KEEP_SCORE = 0.7


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without a held-out quarter of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_model.train(docs, read_table(spark, data_dir, "labels").where(f"not {HELD_OUT}"))
    return quality_model.add_scores(docs, weights).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def link_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of every document, and groups of those that differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether it passes the standard quality policy."""
    rows = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
                       quality_rules.passes(quality_rules.STANDARD).alias("kept"), "failed")


SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
              "net/fr/": "block"}


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier document has."""
    return suffix_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight leading principal components, with unit variance."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    # Beyond some three million vectors the sums of squares outgrow 64 bits, and are null here.
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def encode_and_decode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with a word-level BPE vocabulary and decoded again."""
    return word_bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


ALTERED = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 0"


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and whether it notices that a third of them were put in lower case."""
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda text: manifest.digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("digest"),
                         F.when(F.expr(ALTERED), leaf(lower)).alias("altered"))
    found = manifest.attach_proofs(leaves, leaf="digest", group="lang", order="doc_id", kept=["doc_id", "altered"])
    folded = manifest.fold(F.col("path"), F.coalesce("row.altered", "leaf"))
    return found.select("row.doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
