"""Near-duplicate documents by SimHash, searched with Golay-code keys.

Fingerprints of 64 bits are cut into three segments. Two fingerprints that
differ in at most two bits have a segment without an error, and at most two
errors in each other one. The binary Golay code puts every word of 23 bits
within three bits of exactly one codeword. The codewords nearest to a word and
to its 23 neighbours are one to six; two words at most two bits apart have a
neighbour in common and therefore share one of them. So fingerprints are joined
on the exact value of one segment and a codeword of the next, and verified.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.components import components
from rill.llm.shipping import ship
from rill.session import fresh_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(size, len(words)) - 1:].tolist()
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, last)]
    bits, n = np.zeros(64, np.int64), len(hashes)
    for i in range(0, n, 65_536):
        some = np.array(hashes[i:i + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


@functools.lru_cache(maxsize=1)
def _nearest_codewords() -> np.ndarray:
    """For each word of 23 bits, the number (first 12 bits) of the codeword within three bits of it."""
    def remainders(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ (_GENERATOR << (bit - 11)), words)
        return words

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in itertools.combinations(range(23), n)])
    error_of = np.zeros(1 << 11, np.int32)
    error_of[remainders(errors)] = errors
    words = np.arange(1 << 23, dtype=np.int32)
    return ((words ^ error_of[remainders(words)]) >> 11).astype(np.uint16)


def golay_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and codewords: for each 23-bit word the one to six codewords nearest to it and its neighbours."""
    around = np.array([0, *(1 << i for i in range(23))])
    near = np.sort(_nearest_codewords()[words.astype(np.int64)[:, None] ^ around], axis=1)
    first = np.c_[np.ones(len(near), bool), near[:, 1:] != near[:, :-1]]
    return np.nonzero(first)[0], near[first].astype(np.int64)


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: a segment's number and exact value with a codeword of the next segment."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in _SEGMENTS]
    rows, keys = [], []
    for i in range(3):
        row, codeword = golay_keys(parts[(i + 1) % 3])
        rows.append(row)
        keys.append((i << 60) | (parts[i][row] << 12) | codeword)
    return np.concatenate(rows), np.concatenate(keys)


def _masks(distance: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for n in range(distance + 1)
                     for bits in itertools.combinations(range(64), n)], np.uint64)


def link_group(prints: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """For each of some distinct fingerprints the smallest (as a signed integer) it reaches within the group.

    Small groups compare each pair. In large ones every fingerprint looks up all
    values within the distance, so the work grows with the group, not its square.
    """
    label = prints.view(np.int64).copy()
    if len(prints) <= 4096:
        a, b = [], []
        for i in range(0, len(prints), 512):
            near = np.bitwise_count(prints[i:i + 512, None] ^ prints) <= distance
            x, y = np.nonzero(near)
            a.append(x + i)
            b.append(y)
        a, b = np.concatenate(a), np.concatenate(b)
        spread = lambda: np.minimum.at(label, a, label[b])
    else:
        order = np.argsort(prints)
        ordered, masks = prints[order], _masks(distance)

        def spread() -> None:
            for mask in masks:
                at = np.minimum(np.searchsorted(ordered, prints ^ mask), len(prints) - 1)
                hit = ordered[at] == prints ^ mask
                label[hit] = np.minimum(label[hit], label[order[at[hit]]])
    while True:
        before = label.copy()
        spread()
        if (label == before).all():
            return label


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
            rows, keys = join_keys(some.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), some.column(0).take(pa.array(rows))],
                                             names=["key", "print"])


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links of rows that come sorted by key; a group may reach over several batches."""
    held: list[np.ndarray] = []

    def close(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        links = [np.empty((2, 0), np.int64)]
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            group = prints[start:start + size]
            label = link_group(group.view(np.uint64), distance)
            links.append(np.stack([group, label])[:, label < group])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(links, axis=1)], names=["high", "low"])

    for batch in batches:
        if batch.num_rows:
            rows = np.stack([column.to_numpy() for column in batch.columns])
            if held and held[-1][0, -1] != rows[0, 0]:
                yield close(*np.concatenate(held, axis=1))
                held = []
            cut = int(np.searchsorted(rows[0], rows[0, -1]))  # the last group may go on
            if cut:
                yield close(*np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
    if held:
        yield close(*np.concatenate(held, axis=1))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (as a signed 64-bit integer) of every document."""
    ship(docs.sparkSession)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                prints = np.array([fingerprint(text, shingle_words) for text in rows.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0), "print": pa.array(prints.view(np.int64))})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        hash_rows, "doc_id long, print long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Two fingerprints link when they differ in at most ``max_distance`` (0 to 2)
    bits; a component is named by its smallest document id. Documents with equal
    fingerprints take part in the search once. A text without words, empty or
    null, has fingerprint zero and links like any other. Repeated ids are kept;
    documents with a null id link too, and a component without any id is named
    null. Other columns are left out.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(folder)
    prints = spark.read.schema("doc_id long, print long").parquet(folder)
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = (classes.select("print").mapInArrow(_key_rows, "key long, print long")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: _links(batches, max_distance), "high long, low long"))
    found = components(links).withColumnRenamed("node", "print")
    classes = classes.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The same columns; of each component only the document with the smallest id stays.

    Rows that share an id are one document and stay or go together. Rows without
    an id cannot be named, so they stay.
    """
    others = (near_duplicates(docs, id_col, text_col, **options).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("_other")).distinct())
    return docs.join(others, docs[id_col] == others["_other"], "left_anti")
