"""Removes passages that already occur in a document with a smaller id.

Documents are compared by the suffixes that start at each of their bytes, up to
a fixed length. Sorting all suffixes would take many times the size of the
texts, so they are sorted bucket by bucket, and only where it can matter:

1. Documents are gathered into blocks of a few megabytes. A suffix belongs to
   the bucket of the least 24-byte string (by hash) within its length; equal
   suffixes share it, and neighbours mostly do, so a bucket holds short runs.
2. The buckets that occur in several documents are found from their hashes. Those
   that very many blocks have, such as the ends of a common phrase, would outgrow a
   task. They are split: each suffix gets a bucket of its own.
3. Only runs of those buckets travel, as text, each distinct run of a block once
   and with the smallest document id that has it. One suffix bucket is sorted at
   a time. Suffixes that tie at both ends are told apart by ranks of a
   difference-cover sample, computed beforehand: for any two places there is an
   offset below the cover's period at which both are in the sample. So no sort
   key is longer than a few words, whatever the length compared.
4. Each block learns the smallest id for its runs and cuts the bytes covered.

A passage that a large part of all documents share reaches a bucket once per
block, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.shipping import ship
from rill.llm.token_store import mix

MIN_LENGTH = 50
BLOCK_BYTES = 8 << 20
BUCKET_SUFFIXES = 500_000
SPLIT_BLOCKS = 512  # a bucket of more blocks than this is split
GRAM = 24
PERIOD, COVER = 16, (0, 1, 2, 5, 8)  # every difference modulo 16 lies between two members
NO_ID = np.iinfo(np.int64).max
_STEP = 1 << 20


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position, as a number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", buffer=np.ascontiguousarray(data), strides=(1,))


def _least_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes the least hash of a 24-byte string in it."""
    words = _words(data)
    least = words[:-16] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
    least = (least ^ least >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) ^ words[16:]
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    least ^= least >> np.uint64(32)
    width, done = length - GRAM + 1, 1
    while 2 * done <= width:
        least, done = np.minimum(least[:-done], least[done:]), 2 * done
    return np.minimum(least[:len(least) - (width - done)], least[width - done:])


def _run_hashes(words: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run's text; a run is no longer than two windows, so its first and last cover it."""
    found = count.astype(np.uint64)
    for end in (start, start + count - 1):
        for at in (*range(0, length - 8, 8), length - 8):
            found = mix(found ^ words[end + at])
    return found


def _matches(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places (i, j) with wanted[i] == keys[j]."""
    order = np.argsort(keys, kind="stable")
    low, high = (np.searchsorted(keys[order], wanted, side=side) for side in ("left", "right"))
    each = high - low
    i = np.repeat(np.arange(len(wanted)), each)
    return i, order[np.repeat(low - (np.cumsum(each) - each), each) + np.arange(each.sum())]


class Block:
    """Some documents, in order of their ids, and the runs of windows that share a bucket."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        self.table, self.length = table, length
        self.ids = table.column("key").to_numpy()
        self.raw = b"".join(table.column("text").to_pylist())
        sizes = np.array([len(x.as_buffer()) for x in table.column("text")], np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        data = np.frombuffer(self.raw, np.uint8)
        n, width = len(data) - length + 1, length - GRAM + 1
        starts, buckets = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        breaks = np.unique(np.r_[self.begins, np.maximum(self.begins, self.ends - length + 1)])
        for a in range(0, max(n, 0), _STEP):
            b = min(a + _STEP, n)
            least = _least_grams(data[a:b + length - 1], length)
            own = breaks[np.searchsorted(breaks, a):np.searchsorted(breaks, b)] - a
            new = np.union1d(np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1], own)
            parts = -(-np.diff(np.r_[new, b - a]) // width)  # runs of repetitive text are cut to the usual size
            first = np.cumsum(parts) - parts
            new = np.repeat(new, parts) + width * (np.arange(parts.sum()) - np.repeat(first, parts))
            starts.append(new + a)
            buckets.append(mix(least[new]))  # the least of many hashes is small; mixed again, they spread evenly
        start, bucket = np.concatenate(starts), np.concatenate(buckets)
        count = np.diff(np.r_[start, max(n, 0)])
        doc = np.searchsorted(self.ends, start, side="right")
        inside = start + length <= self.ends[np.minimum(doc, len(self.ends) - 1)] if len(start) else start > 0
        self.start, self.bucket, self.count, self.doc = start[inside], bucket[inside], count[inside], doc[inside]
        self.split_up = np.zeros(len(self.start), bool)

    def split(self, keys: np.ndarray, parts: int) -> None:
        """Cuts the runs of some buckets into single windows, each with a bucket of its own."""
        some = np.isin(_key(self.bucket, parts), keys)
        if not some.any():
            return
        each = np.where(some, self.count, 1)
        of = np.repeat(np.arange(len(each)), each)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)
        self.start, self.doc, self.split_up = self.start[of] + offset, self.doc[of], some[of]
        self.count = np.where(self.split_up, 1, self.count[of])
        own = _run_hashes(_words(np.frombuffer(self.raw, np.uint8)), self.start, self.count, self.length)
        self.bucket = np.where(self.split_up, own, self.bucket[of])

    def same_runs(self) -> np.ndarray:
        """For each run the first run of the block with the same text; ids ascend, so it has the smallest id."""
        words = _words(np.frombuffer(self.raw, np.uint8))
        _, first, of = np.unique(_run_hashes(words, self.start, self.count, self.length), return_index=True,
                                 return_inverse=True)
        return first[of]

    def in_several(self) -> np.ndarray:
        """Whether each run's bucket occurs in documents of different ids within the block."""
        order = np.argsort(self.bucket, kind="stable")
        edges = np.flatnonzero(np.r_[True, self.bucket[order][1:] != self.bucket[order][:-1]]) if len(order) else order
        ids, last = self.ids[self.doc[order]], np.r_[edges[1:], len(order)] - 1
        several = np.empty(len(order), bool)
        several[order] = np.repeat(ids[edges] != ids[last], np.diff(np.r_[edges, len(order)])) if len(order) else False
        return several


def _part(bucket: np.ndarray, parts: int) -> np.ndarray:
    return (bucket >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _key(bucket: np.ndarray, parts: int) -> np.ndarray:
    """A bucket as its part and the five bytes that are told about it."""
    return _part(bucket, parts) << np.uint64(40) | bucket & np.uint64((1 << 40) - 1)


def _short(bucket: np.ndarray) -> bytes:
    """Five bytes of each hash; with the part that they go to, they tell buckets apart well enough to look closer."""
    return bucket.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _long(short: bytes) -> np.ndarray:
    out = np.zeros((len(short) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(short, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _spans(sorted_parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.flatnonzero(np.r_[True, sorted_parts[1:] != sorted_parts[:-1], True]) if len(sorted_parts) else []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(sorted_parts[a]), slice(int(a), int(b))


def _announce(table: pa.Table, length: int, parts: int) -> pa.Table:
    """The buckets of a block, by the part that compares them."""
    buckets = np.unique(Block(table, length).bucket)
    spans = list(_spans(_part(buckets, parts)))
    return pa.table({"part": pa.array([part for part, _ in spans], pa.int64()),
                     "block": pa.array([table.column("block")[0].as_py()] * len(spans), pa.int64()),
                     "buckets": pa.array([_short(buckets[span]) for _, span in spans], pa.binary())})


def _shared(table: pa.Table) -> pa.Table:
    """Those buckets of each block that another block has too, and those that very many have."""
    lists = [_long(x) for x in table.column("buckets").to_pylist()]
    _, of, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    found = np.split(counts[of], np.cumsum([len(x) for x in lists])[:-1])
    kept, wide = ([_short(x[n > least]) for x, n in zip(lists, found, strict=True)] for least in (1, SPLIT_BLOCKS))
    return pa.table({"block": table.column("block"), "part": table.column("part"),
                     "buckets": pa.array(kept, pa.binary()), "wide": pa.array(wide, pa.binary())}).filter(
        pa.array([len(x) > 0 for x in kept]))


_RUNS = ("texts", "counts", "owners", "runs", "buckets")


def _send_runs(table: pa.Table, shared: pa.Table, length: int, parts: int) -> pa.Table:
    """The texts of a block's runs in shared buckets, each once, by part; and, on their way back, its split buckets."""
    names = ["part", "block", *_RUNS, "split"]
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 6]
    rows: list[tuple] = []
    if table.num_rows:
        block = Block(table, length)
        keys = lambda name: np.concatenate([np.empty(0, np.uint64), *(
            np.uint64(part) << np.uint64(40) | _long(x) for part, x in
            zip(shared.column("part").to_pylist(), shared.column(name).to_pylist(), strict=True))])
        wide = keys("wide")
        block.split(wide, parts)
        part = _part(block.bucket, parts)
        sent = np.isin(_key(block.bucket, parts), keys("buckets")) | block.in_several() | block.split_up
        chosen = np.flatnonzero((block.same_runs() == np.arange(len(part))) & sent)
        chosen = chosen[np.argsort(part[chosen], kind="stable")]
        number = table.column("block")[0].as_py()
        if len(wide):
            rows.append((number % parts, number, *[b""] * 5, wide.astype("<u8").tobytes()))
        for to, span in _spans(part[chosen]):
            runs = chosen[span]
            start, count = block.start[runs], block.count[runs]
            texts = [block.raw[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)]
            rows.append((to, number, b"".join(texts), count.astype("<u2").tobytes(),
                         block.ids[block.doc[runs]].astype("<i8").tobytes(), runs.astype("<u4").tobytes(),
                         block.bucket[runs].astype("<u4").tobytes(), b""))
    columns = list(zip(*rows, strict=True)) or [()] * 8
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _ranks(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of some rows by columns of numbers, and each row's rank; equal rows have equal ranks."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        ordered = column[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


def least_owners(text: np.ndarray, suffixes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each suffix the smallest owner of any that is equal to it over ``length`` (at least 32) bytes."""
    words, least = _words(text), owners.copy()
    ends = [words[suffixes + at] for at in (0, 8, length - 16, length - 8)]
    _, rank = _ranks(ends)
    tied = np.flatnonzero(np.bincount(rank)[rank] > 1)
    if not len(tied):
        return least
    # Ranks of the cover sample, over as many bytes as lie within every window at any offset below the period.
    depth = length - PERIOD + 1
    sample = np.zeros(PERIOD, bool)
    sample[list(COVER)] = True
    needed = np.zeros(len(text) + PERIOD, bool)
    for offset in range(PERIOD):
        needed[suffixes[tied] + offset] = True
    places = np.flatnonzero(needed)
    places = places[sample[places % PERIOD]]
    _, names = _ranks([words[places + at] for at in (*range(0, depth - 8, 8), depth - 8)])
    name_at = np.zeros(len(text) + PERIOD, np.int64)
    name_at[places] = names
    for offset in range(PERIOD):
        some = tied[sample[(suffixes[tied] + offset) % PERIOD]]
        both = rank[some] << 32 | name_at[suffixes[some] + offset]
        order = np.argsort(both)
        edges = np.flatnonzero(np.r_[True, both[order][1:] != both[order][:-1]]) if len(order) else order
        if len(edges):
            smallest = np.minimum.reduceat(owners[some[order]], edges)
            found = np.repeat(smallest, np.diff(np.r_[edges, len(order)]))
            least[some[order]] = np.minimum(least[some[order]], found)
    return least


def _sort_buckets(table: pa.Table, length: int) -> pa.Table:
    """Sorts the suffixes of one part, bucket by bucket; tells each block where a smaller id has the same text."""
    columns = {name: table.column(name).to_pylist() for name in _RUNS}
    join = lambda name, kind: np.frombuffer(b"".join(columns[name]), kind).astype(np.int64)
    count, owner, run, bucket = (join(n, k) for n, k in zip(_RUNS[1:], ("<u2", "<i8", "<u4", "<u4"), strict=True))
    text = np.frombuffer(b"".join(columns["texts"]), np.uint8)
    row = np.repeat(np.arange(table.num_rows), [len(x) // 2 for x in columns["counts"]])
    size = count + length - 1
    begin = np.cumsum(size) - size
    # Equal runs of several blocks are sorted once, and only if their bucket holds other runs too.
    _, distinct, of = np.unique(_run_hashes(_words(text), begin, count, length), return_index=True, return_inverse=True)
    first_owner = np.full(len(distinct), NO_ID)
    np.minimum.at(first_owner, of, owner)
    earlier = np.flatnonzero(first_owner[of] < owner)
    replies = [(row[earlier], run[earlier], np.zeros(len(earlier), np.int64), count[earlier], first_owner[of[earlier]])]
    _, bucket_of, runs_in = np.unique(bucket[distinct], return_inverse=True, return_counts=True)
    order = np.flatnonzero(runs_in[bucket_of] > 1)
    order = order[np.argsort(bucket_of[order], kind="stable")]
    total, in_order = np.cumsum(count[distinct[order]]), bucket_of[order]
    at = 0
    while at < len(order):
        # whole buckets, as many as fit, and at least one
        to = np.searchsorted(total, (total[at - 1] if at else 0) + BUCKET_SUFFIXES)
        to = int(np.searchsorted(in_order, in_order[min(max(to, at + 1), len(order)) - 1], side="right"))
        groups, at = order[at:to], to
        some = distinct[groups]
        local = np.cumsum(size[some]) - size[some]
        from_ = np.repeat(begin[some] - local, size[some]) + np.arange(size[some].sum())
        first = np.cumsum(count[some]) - count[some]
        offset = np.arange(count[some].sum()) - np.repeat(first, count[some])
        own, group = np.repeat(first_owner[groups], count[some]), np.repeat(groups, count[some])
        least = least_owners(text[from_], np.repeat(local, count[some]) + offset, own, length)
        earlier = np.flatnonzero(least < own)
        if len(earlier):  # neighbours in a run with the same owner make one reply, to every block that has the run
            o, g, w = offset[earlier], group[earlier], least[earlier]
            new = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (o[1:] != o[:-1] + 1) | (w[1:] != w[:-1])])
            n = np.diff(np.r_[new, len(o)])
            i, to_run = _matches(g[new], of)
            replies.append((row[to_run], run[to_run], o[new][i], n[i], w[new][i]))
    to_row, *values = (np.concatenate(x) for x in zip(*replies, strict=True))
    order = np.argsort(to_row, kind="stable")
    spans = list(_spans(to_row[order]))
    blocks = table.column("block").to_pylist()
    packed = [(blocks[i], *[v[order][span].astype("<i8").tobytes() for v in values], b"") for i, span in spans]
    packed += [(block, *[b""] * 4, split) for block, split in zip(blocks, table.column("split").to_pylist(), strict=True)
               if split]
    return pa.table({name: pa.array([x[i] for x in packed], pa.binary() if i else pa.int64())
                     for i, name in enumerate(("block", "run", "at", "n", "owner", "split"))})


def _covered(block: Block, replies: pa.Table) -> np.ndarray:
    """Whether each byte of a block lies in a window that a document with a smaller id has."""
    first, mine = block.same_runs(), block.ids[block.doc]
    whole = np.flatnonzero(mine[first] < mine)
    run, at, n, owner = (np.frombuffer(b"".join(replies.column(c).to_pylist()), "<i8") for c in
                         ("run", "at", "n", "owner"))
    reply, to = _matches(run, first)
    late = owner[reply] < mine[to]
    reply, to = reply[late], to[late]
    begin = np.r_[block.start[whole], block.start[to] + at[reply]]
    end = np.r_[block.start[whole] + block.count[whole], block.start[to] + at[reply] + n[reply]] + block.length - 1
    change = np.zeros(len(block.raw) + 1, np.int32)
    np.add.at(change, begin, 1)
    np.subtract.at(change, end, 1)
    return np.cumsum(change, dtype=np.int32)[:-1] > 0


def _cut(table: pa.Table, replies: pa.Table, length: int, parts: int, as_text: bool) -> pa.Table:
    block = Block(table, length)
    block.split(np.frombuffer(b"".join(replies.column("split").to_pylist()), "<u8"), parts)
    gone, data = _covered(block, replies), np.frombuffer(block.raw, np.uint8)
    kept, removed, spans = [], [], []
    for a, b in zip(block.begins.tolist(), block.ends.tolist(), strict=True):
        out = gone[a:b]
        removed.append(int(out.sum()))
        spans.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()))
        kept.append(data[a:b][~out].tobytes() if removed[-1] else block.raw[a:b])
    if as_text:
        return pa.table({"rest": block.table.column("rest"),
                         "text": pa.array([x.decode(errors="ignore") for x in kept], pa.string())})
    return pa.table({"rest": block.table.column("rest"), "n_bytes": pa.array(block.ends - block.begins),
                     "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                     "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())})


def _deduplicate(docs: DataFrame, rest: F.Column, id_col: str, text_col: str, length: int, as_text: bool) -> DataFrame:
    if length < 2 * PERIOD:
        raise ValueError(f"the length must be at least {2 * PERIOD}")
    spark = docs.sparkSession
    ship(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).head()[0] or 0
    n = max(size // BLOCK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("key"), text.alias("text"),
                       rest.alias("rest"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(n)))
    blocks = rows.groupBy("block")
    announced = blocks.applyInArrow(lambda t: _announce(t, length, n), "part long, block long, buckets binary")
    shared = announced.groupBy("part").applyInArrow(_shared, "block long, part long, buckets binary, wide binary")
    runs = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, s: _send_runs(t, s, length, n),
        "part long, block long, " + ", ".join(f"{name} binary" for name in (*_RUNS, "split")))
    replies = runs.groupBy("part").applyInArrow(
        lambda t: _sort_buckets(t, length), "block long, run binary, at binary, n binary, owner binary, split binary")
    kind = rows.schema["rest"].dataType.simpleString()
    return blocks.cogroup(replies.groupBy("block")).applyInArrow(
        lambda t, r: _cut(t, r, length, n, as_text),
        f"rest {kind}, " + ("text string" if as_text else
                            "n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    A byte is removed when a string of ``length`` bytes that covers it also
    starts in a document with a smaller id. Strings are compared as UTF-8 bytes
    of the given texts and never span two documents. A null text counts as
    empty. A null id comes after all others; rows with equal ids don't remove
    anything from each other. Other columns are left out.
    """
    found = _deduplicate(docs, F.col(id_col), id_col, text_col, length, False)
    return found.select(F.col("rest").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = MIN_LENGTH) -> DataFrame:
    """The same rows and columns with repeated passages cut from the texts; a null text becomes empty.

    Where a cut splits a character, what is left of the character goes too.
    """
    others = [c for c in docs.columns if c != text_col]
    found = _deduplicate(docs, F.struct(*[F.col(f"`{c}`") for c in others]), id_col, text_col, length, True)
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns])
