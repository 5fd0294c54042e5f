"""Packing token sequences into fixed windows by the sum-of-squares rule.

Whole windows are cut off a document first. What is left goes, online, into the
fill level for which the sum of the squared numbers of partially filled windows
per level becomes smallest; an array holds these numbers. Documents may be cut,
so when many windows are open, and at the end, the emptiest windows are used to
top up the fullest. Each task therefore leaves at most one window unfilled and
holds a bounded number of open windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.bpe import json_encoder
from rill.llm.shipping import ship

WINDOW = 1024
MAX_OPEN = 1024
_NEVER = 2**62


class LevelPacker:
    """Places pieces into windows of ``size`` tokens and returns the windows that are full.

    A piece is (document, start, ids as bytes of 4 per token); a window is a list of pieces.
    """

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, np.int64)  # partially filled windows by fill level
        self.windows: list[list[list]] = [[] for _ in range(size)]
        self.n_open = 0

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) that keeps the sum of squares smallest; of equals the fullest."""
        levels = self.size - length + 1
        change = np.empty(levels, np.int64)
        change[:] = 2 * self.counts[length:length + levels] + 1
        change[-1] = 0  # a window that becomes full is no longer counted
        change[1:] -= 2 * self.counts[1:levels] - 1
        change[1:][self.counts[1:levels] == 0] = _NEVER
        return int(levels - 1 - np.argmin(change[::-1]))

    def place(self, doc: int, start: int, ids: bytes) -> list[list]:
        length = len(ids) // 4
        level = self.level_for(length)
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        self.n_open -= level > 0
        window.append((doc, start, ids))
        if level + length == self.size:
            return [window]
        self._open(window, level + length)
        return self.merge() if self.n_open > self.max_open else []

    def _open(self, window: list, level: int) -> None:
        self.windows[level].append(window)
        self.counts[level] += 1
        self.n_open += 1

    def merge(self) -> list[list]:
        """Tops up the fullest windows with pieces of the emptiest; at most one stays open."""
        left = [(level, window) for level in range(1, self.size) for window in self.windows[level]]
        self.windows, self.n_open = [[] for _ in range(self.size)], 0
        self.counts[:] = 0
        full, spare, first = [], [], 0
        while first < len(left) or spare:
            if first < len(left):
                level, window = left.pop()
            else:
                level, window = 0, []
            while level < self.size and (spare or first < len(left)):
                if not spare:
                    spare = left[first][1][::-1]
                    first += 1
                doc, start, ids = spare.pop()
                room = 4 * (self.size - level)
                window.append((doc, start, ids[:room]))
                level += min(room, len(ids)) // 4
                if len(ids) > room:
                    spare.append((doc, start + room // 4, ids[room:]))
            if level == self.size:
                full.append(window)
            else:
                self._open(window, level)
        return full

    def finish(self) -> list[list]:
        full = self.merge()
        rest = [window for windows in self.windows for window in windows]
        self.__init__(self.size, self.max_open)
        return full + rest


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, size: int,
          with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, packer = json_encoder(vocabulary), LevelPacker(size)
    end, sequence = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 40
    docs: dict[int, tuple] = {}  # key and length of documents that have pieces in open windows
    number, key_type = 0, pa.int64()

    def rows(windows: list[list]) -> pa.RecordBatch:
        nonlocal sequence
        out = []
        for window in windows:
            offset = 0
            for doc, start, ids in window:
                key, total = docs[doc]
                out.append((key, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1
        columns = list(zip(*out, strict=True)) or [()] * 8
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [key_type, *[pa.int64()] * 6, pa.binary()]
        n = 7 + with_ids
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:n], types[:n], strict=True)],
                                          names=names[:n])

    for batch in batches:
        key_type = batch.column(0).type
        for some in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            full = []
            for key, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                docs[number] = (key, len(ids) // 4)
                whole = len(ids) // (4 * size) * size
                full += [[(number, at, ids[4 * at:4 * (at + size)])] for at in range(0, whole, size)]
                if len(ids) > 4 * whole:
                    full += packer.place(number, whole, ids[4 * whole:])
                number += 1
            yield rows(full)
            held = {piece[0] for windows in packer.windows for window in windows for piece in window}
            docs = {doc: docs[doc] for doc in held}
    yield rows(packer.finish())


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, size: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encodes every text, appends ``end_id`` and packs the ids into windows of ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (in its sequence) and, with ``with_ids``, the ``ids`` as little-endian
    unsigned 32-bit integers. Every id lies in exactly one piece.

    Each partition is packed by itself, without a shuffle. A null text counts as
    empty and yields its end id alone. Null and repeated ids are packed like any
    other. Other columns are left out. An empty table yields no rows.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = (f"doc_id {rows.schema[0].dataType.simpleString()}, start long, length long, ids_crc32 long, "
              "doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids)
    return rows.mapInArrow(lambda batches: _pack(batches, vocabulary, end_id, size, with_ids), schema)
