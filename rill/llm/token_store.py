"""Token-id files in key order with a minimal perfect hash index.

``write_store`` encodes documents and writes their ids into shard files, in
ascending order of the document key. A record is a 12-byte head (ids before it
in the shard, number of ids) and the raw ids, 2 bytes each where the vocabulary
allows it and 4 otherwise.

The index finds a document without searching. Its keys are split by hash into
parts; each part numbers its n keys from 0 to n-1 without gaps (a key takes the
first of several bit arrays in which its position is its own), and stores for
each number a fingerprint of the key, the shard and the place in it.

Layout of a store: ``shards/*.ids``, ``directory`` (Parquet, one row per
document), ``index`` (Parquet, one row per part).
"""

from __future__ import annotations

import io
import posixpath
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.bpe import json_encoder
from rill.llm.shipping import ship

HEAD = np.dtype([("start", "<u8"), ("n", "<u4")])
ENTRY = np.dtype([("print", "<u4"), ("shard", "<u4"), ("at", "<u8"), ("copies", "<u4")])
KEYS_PER_PART = 1_000_000
_NULL_KEY = np.uint64(0x6E756C6C)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit mixing function; one to one for each seed."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Integer keys as mixed 64-bit values; null has a value of its own."""
    values = mix(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), 98)
    return np.where(keys.is_null().to_numpy(zero_copy_only=False), mix(np.array([_NULL_KEY]), 99)[0], values)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 to n-1 without gaps."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) - 1 for bits in levels]
        self.before = [0, *accumulate(int(bits.sum()) for bits in levels)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) > 200:
                raise ValueError("the keys are not distinct")
            at = mix(keys, len(levels)) % np.uint64(2 * len(keys))
            own = np.bincount(at.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(own)
            keys = keys[~own[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not built in, any number or -1."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = (mix(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[open_[hit]] = self.before[level] + ranks[at[hit]]
            open_ = open_[~hit]
        return out

    def to_bytes(self) -> tuple[bytes, bytes]:
        sizes = np.array([len(bits) for bits in self.levels], "<u4")
        return sizes.tobytes(), b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, sizes: bytes, packed: bytes) -> PerfectHash:
        levels, at = [], 0
        for size in np.frombuffer(sizes, "<u4").tolist():
            n = (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(packed, np.uint8, n, at), count=size).astype(bool))
            at += n
        return cls(levels)


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def _write_shard(batches: Iterator[pa.RecordBatch], uri: str, vocabulary: str, end_id: int,
                 width: str) -> Iterator[pa.RecordBatch]:
    """Writes one partition as one shard, under a name of this attempt; yields its directory."""
    encoder, end = json_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
    context = TaskContext.get()
    name = f"{context.partitionId():06d}-{context.taskAttemptId()}.ids"
    store, root = _open_store(uri)
    store.create_dir(posixpath.join(root, "shards"), recursive=True)
    start = at = 0
    with store.open_output_stream(posixpath.join(root, "shards", name), buffer_size=1 << 20) as out:
        for batch in batches:
            for some in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                places = []
                for text in some.column(1).to_pylist():
                    ids = np.frombuffer(encoder.encode(text or "") + end, "<u4")
                    record = np.array([(start, len(ids))], HEAD).tobytes() + ids.astype(width).tobytes()
                    out.write(record)
                    places.append((at, len(ids)))
                    at, start = at + len(record), start + len(ids)
                where, n = zip(*places, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column(0), "shard": pa.array([name] * len(n), pa.string()),
                    "at": pa.array(where, pa.int64()), "n_tokens": pa.array(n, pa.int64())})


def _index_part(table: pa.Table) -> pa.Table:
    """One part of the index. Copies of a key are neighbours in a shard; the first is stored with their number."""
    table = table.sort_by([("shard", "ascending"), ("at", "ascending")])
    hashed = hash_keys(table.column("doc_id").combine_chunks())
    keys, first, copies = np.unique(hashed, return_index=True, return_counts=True)
    perfect = PerfectHash.build(keys)
    numbers, shards = perfect.numbers(keys), table.column("shard").combine_chunks().dictionary_encode()
    entries = np.empty(len(keys), ENTRY)
    entries["print"][numbers] = keys >> np.uint64(32)
    entries["shard"][numbers] = shards.indices.to_numpy()[first]
    entries["at"][numbers] = table.column("at").to_numpy()[first]
    entries["copies"][numbers] = copies
    sizes, packed = perfect.to_bytes()
    return pa.table({"part": table.column("part")[:1], "sizes": pa.array([sizes], pa.binary()),
                     "bits": pa.array([packed], pa.binary()), "entries": pa.array([entries.tobytes()], pa.binary()),
                     "shards": pa.array([shards.dictionary.to_pylist()], pa.list_(pa.string()))})


def write_store(docs: DataFrame, uri: str, vocabulary: str, end_id: int = 2, id_col: str = "doc_id",
                text_col: str = "text", keys_per_part: int = KEYS_PER_PART) -> None:
    """Encodes every text, appends ``end_id`` and writes a store below ``uri`` (a folder all executors share).

    Keys are integers; null comes first. A null text counts as empty. Repeated
    keys are all kept, next to each other. Files of failed attempts are never
    listed in the directory.
    """
    spark = docs.sparkSession
    ship(spark)
    width = "<u2" if len(_vocabulary(vocabulary)) <= 1 << 16 else "<u4"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _write_shard(batches, uri, vocabulary, end_id, width),
                       "doc_id long, shard string, at long, n_tokens long").write.parquet(f"{uri}/directory")
    directory = spark.read.parquet(f"{uri}/directory")
    parts = directory.count() // keys_per_part + 1
    (directory.withColumn("part", part_of("doc_id", parts)).groupBy("part")
     .applyInArrow(_index_part, "part long, sizes binary, bits binary, entries binary, shards array<string>")
     .withColumns({"parts": F.lit(parts), "width": F.lit(width)}).write.parquet(f"{uri}/index"))


def part_of(key: str, parts: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("long")


def _vocabulary(path: str) -> range:
    from tokenizers import Tokenizer

    return range(Tokenizer.from_file(path).get_vocab_size())


def locate(spark: SparkSession, uri: str, keys: DataFrame) -> DataFrame:
    """Looks keys (first column) up in the index: ``doc_id``, ``shard``, ``at`` and ``copies`` of those it holds.

    A key that is asked for several times is answered once.
    """
    ship(spark)
    index = spark.read.parquet(f"{uri}/index")
    head = index.select("parts").head()
    keys = keys.select(F.col(keys.columns[0]).cast("long").alias("doc_id")).distinct()

    def find(asked: pa.Table, part: pa.Table) -> pa.Table:
        wanted = asked.column("doc_id").combine_chunks()
        if not part.num_rows or not len(wanted):
            return pa.table({"doc_id": wanted[:0], "shard": pa.array([], pa.string()), "at": pa.array([], pa.int64()),
                             "copies": pa.array([], pa.int64())})
        row = part.to_pylist()[0]
        hashed = hash_keys(wanted)
        numbers = PerfectHash.from_bytes(row["sizes"], row["bits"]).numbers(hashed)
        entries = np.frombuffer(row["entries"], ENTRY)[numbers]
        found = (numbers >= 0) & (entries["print"] == (hashed >> np.uint64(32)))
        entries, names = entries[found], np.array(row["shards"], object)
        return pa.table({"doc_id": wanted.filter(pa.array(found)), "shard": pa.array(names[entries["shard"]], pa.string()),
                         "at": pa.array(entries["at"].astype(np.int64)),
                         "copies": pa.array(entries["copies"].astype(np.int64))})

    asked = keys.withColumn("part", part_of("doc_id", head.parts if head else 1))
    return asked.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(
        find, "doc_id long, shard string, at long, copies long")


def _read_records(batches: Iterator[pa.RecordBatch], uri: str, before: dict[str, int], width: str,
                  with_ids: bool) -> Iterator[pa.RecordBatch]:
    store, root = _open_store(uri)
    size, name, shard = np.dtype(width).itemsize, None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["shard"] != name:
                name = row["shard"]
                shard = io.BufferedReader(store.open_input_file(posixpath.join(root, "shards", name)), 1 << 20)
            shard.seek(row["at"])
            for _ in range(row["copies"]):
                start, n = np.frombuffer(shard.read(HEAD.itemsize), HEAD)[0].tolist()
                ids = np.frombuffer(shard.read(size * n), width).astype("<u4").tobytes()
                out.append((row["doc_id"], before[name] + start, n, zlib.crc32(ids), ids if with_ids else None))
        columns = list(zip(*out, strict=True)) or [()] * 5
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:4 + with_ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if k != "ids" else pa.binary()) for k, c in zip(names, columns)], names=names)


def read_documents(spark: SparkSession, uri: str, keys: DataFrame, with_ids: bool = False) -> DataFrame:
    """Reads documents of a store by key: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, with ``with_ids``, the ``ids`` as little-endian unsigned 32-bit integers.

    Places are found through the index, then each shard is read in its own order.
    """
    totals = (spark.read.parquet(f"{uri}/directory").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .orderBy("shard").collect())  # one row per shard
    before = dict(zip([row.shard for row in totals], accumulate((row.n for row in totals), initial=0)))
    head = spark.read.parquet(f"{uri}/index").select("width").head()
    places = locate(spark, uri, keys)
    return (places.repartition("shard").sortWithinPartitions("shard", "at")
            .mapInArrow(lambda batches: _read_records(batches, uri, before, head.width if head else "<u2", with_ids),
                        "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids))
