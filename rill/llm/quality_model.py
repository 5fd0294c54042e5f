"""A quality classifier: logistic regression on hashed word n-grams, trained online.

Features are n-grams of words and of word shapes (which kinds of characters a
word has, and whether it repeats one of the three words before it), hashed into
a table of fixed size. Each kind of n-gram counts by its share in the document,
so long and short texts compare. Training follows the regularised leader
(FTRL-proximal) row by row; a score is the logistic of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.shipping import ship
from rill.llm.token_store import mix

BITS = 18
MAX_TRAINING_ROWS = 40_000
SHARDS = 8

_KIND = np.zeros(256, np.uint8)  # what a word has: bits for each kind of character
for _chars, _bit in ((range(97, 123), 1), (range(65, 91), 2), (range(48, 58), 4), (range(128, 256), 8),
                     (b".,;:'\"()?-", 16), (b"!", 32), (b"#*$%&<>~^=_@+\\/[]{}`", 64), (b"|", 128)):
    _KIND[list(_chars)] = _bit
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x100000001B3)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, by Horner's rule over all words at once."""
    hashes, lengths = (ends - starts).astype(np.uint64), ends - starts
    order = np.argsort(-lengths, kind="stable")
    left = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for i, n in enumerate(left[:64].tolist()):
        some = order[:n]
        hashes[some] = hashes[some] * _BASE + data[starts[some] + i]
    for word in order[:left[64] if len(left) > 64 else 0].tolist():  # very long words
        for part in range(starts[word] + 64, ends[word], 8):
            value = int.from_bytes(data[part:min(part + 8, ends[word])].tobytes(), "little")
            hashes[word] = (int(hashes[word]) * int(_BASE) + value) % 2**64
    return hashes


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document numbers, table places and values of the n-grams of some texts."""
    raw = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    doc = np.searchsorted(np.cumsum([len(x) + 1 for x in raw]), starts, side="right")
    words = _word_hashes(data, starts, ends)
    kinds = _KIND[data]
    shape = np.bitwise_or.reduceat(kinds, np.c_[starts, ends].ravel()[:2 * len(starts)])[::2].astype(np.uint64)
    for back in (1, 2, 3):
        shape[back:] |= ((words[back:] == words[:-back]) & (doc[back:] == doc[:-back])).astype(np.uint64) << np.uint64(7 + back)
    docs, places, values = [], [], []
    for number, (values_of, size) in enumerate(((words, 1), (words, 2), (shape, 1), (shape, 2), (shape, 3))):
        if len(words) < size:
            continue
        n = len(words) - size + 1
        gram = np.full(n, number, np.uint64)
        for i in range(size):
            gram = mix(gram ^ values_of[i:i + n], number)
        same = doc[:n] == doc[size - 1:]
        of, gram = doc[:n][same], gram[same]
        docs.append(of)
        places.append((gram >> np.uint64(64 - BITS)).astype(np.int64))
        values.append(1 / np.maximum(np.bincount(of, minlength=len(texts)), 1)[of])
    return np.concatenate(docs), np.concatenate(places), np.concatenate(values)


class Leader:
    """Follow-the-regularised-leader (proximal) for logistic loss; the last weight is the intercept."""

    def __init__(self, alpha: float = 0.5, beta: float = 0.1, l1: float = 1e-4, l2: float = 1e-3):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        kept = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, kept / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        """at: distinct places."""
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _train_shard(table: pa.Table, passes: int) -> pa.Table:
    order = sorted(zip(table.column("key").to_pylist(), table.column("text").to_pylist(),
                       table.column("label").to_pylist(), strict=True))
    rows = []
    for _, text, label in order:
        _, at, x = features([text])
        places, inverse = np.unique(at, return_inverse=True)
        rows.append((np.r_[places, 1 << BITS].astype(np.int32),
                     np.r_[np.bincount(inverse, x, len(places)), 1].astype(np.float32), label))
    leader = Leader()
    for _ in range(passes):
        for at, x, label in rows:
            leader.learn(at, x, label)
    return pa.table({"weights": pa.array([leader.weights(slice(None)).astype("<f4").tobytes()], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS, passes: int = 10) -> np.ndarray:
    """Weights learned from labelled documents: at most about ``max_rows`` of them, chosen by a hash of the id.

    The sample is split into a fixed number of shards that learn side by side;
    their weights are averaged. An id labelled more than once has the label most
    of its rows give; null labels, ids and texts are left out. Without any
    labelled row all weights are zero, and every score is one half.
    """
    ship(docs.sparkSession)
    votes = (labels.select(F.col(id_col).alias("key"), F.col(label_col).alias("label")).dropna().groupBy("key")
             .agg((F.avg("label") >= 0.5).cast("int").alias("label")))
    share = min(1.0, max_rows / max(votes.count(), 1))
    chosen = votes.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).dropna()
    rows = texts.join(F.broadcast(chosen), "key")  # at most about max_rows rows
    shards = rows.withColumn("shard", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(SHARDS))).groupBy("shard")
    learned = shards.applyInArrow(lambda table: _train_shard(table, passes), "weights binary").collect()
    weights = [np.frombuffer(row.weights, "<f4") for row in learned]
    return np.mean(weights, axis=0) if weights else np.zeros((1 << BITS) + 1, np.float32)


def score_texts(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    doc, at, x = features([text or "" for text in texts])
    return 1 / (1 + np.exp(-np.clip(np.bincount(doc, weights[at] * x, len(texts)) + weights[-1], -30, 30)))


def add_scores(docs: DataFrame, weights: np.ndarray, text_col: str = "text", name: str = "score") -> DataFrame:
    """The same rows and columns and a score from 0 to 1; a null text counts as empty.

    A column of the input that has the name of the score is replaced.
    """
    spark = docs.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(weights)  # a table of fixed size
    docs = docs.drop(name)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield rows.append_column(name, pa.array(score_texts(rows.column(at).to_pylist(), shared.value)))

    return docs.mapInArrow(score, f"{_ddl(docs)}, `{name}` double")


def _ddl(docs: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
