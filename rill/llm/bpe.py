"""Byte-level BPE encoding and decoding by overlapping chunks.

Long texts are cut into overlapping chunks that are pre-tokenised and encoded
in parallel. Two neighbouring chunks see the same characters in their overlap;
from the first pre-token boundary that both agree on, their pre-tokens are the
same, so the left chunk's pieces are kept up to that boundary and the right
chunk's pieces from there on. Decoding concatenates the raw bytes of the ids.

Pieces (pre-tokens) repeat a lot, so their ids are kept in a bounded table.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.shipping import ship

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 64

# The split pattern spelled out for characters below U+0250, where the classes
# of letters, numbers and white space are fixed.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN_SPLIT = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")
# No pre-token goes on after the end of a run of letters or of numbers, wherever
# pre-tokenising began.
_SURE_BOUNDARY = regex.compile(r"\p{L}\P{L}|\p{N}\P{N}")


class PieceEncoder(dict):
    """Maps a piece to its ids as little-endian unsigned 32-bit bytes.

    It holds at most ``limit`` pieces and the ones before these, so a full table
    loses only what has not been looked up for a while.
    """

    limit = 400_000

    def __init__(self, encode_piece: Callable[[str], list[int]], special: str | None = None,
                 encode_whole: Callable[[str], list[int]] | None = None):
        super().__init__()
        self.encode_piece, self.special, self.encode_whole = encode_piece, special, encode_whole
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self[piece] = self.older.get(piece) or np.array(self.encode_piece(piece), "<u4").tobytes()
        return ids

    @staticmethod
    def pieces(text: str) -> list[str]:
        if _BEYOND_LATIN.search(text):
            return regex.findall(SPLIT_PATTERN, text)
        return _LATIN_SPLIT.findall(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as bytes."""
        if self.special and self.special in text:
            return np.array(self.encode_whole(text), "<u4").tobytes()
        return b"".join([self[piece] for piece in self.pieces(text)])


@functools.lru_cache(maxsize=4)
def rank_encoder(path: str) -> tuple[PieceEncoder, list[bytes]]:
    """An encoder for a tiktoken rank file without special tokens, and the bytes of each id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    library = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return PieceEncoder(library.encode_ordinary), by_id


# Byte-level vocabularies write each byte as a character: printable ones as they are, the others from U+0100 on.
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
BYTE_CHARS = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


@functools.lru_cache(maxsize=4)
def json_encoder(path: str) -> PieceEncoder:
    """An encoder for a byte-level vocabulary of the tokenizers library; its special token in a text is honoured."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    whole = lambda text: library.encode(text, add_special_tokens=False).ids
    special = library.id_to_token(library.get_vocab_size() - 1)
    model = library.model
    piece = lambda text: [t.id for t in model.tokenize(text.encode().decode("latin-1").translate(BYTE_CHARS))]
    return PieceEncoder(piece, special, whole)


def decode(ids: bytes, by_id: list[bytes]) -> bytes:
    return b"".join([by_id[i] for i in np.frombuffer(ids, "<u4").tolist()])


def chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[tuple[int, int]]:
    """Start and end of overlapping chunks; each overlap holds a boundary that both sides are sure to see."""
    start = 0
    while True:
        sure = _SURE_BOUNDARY.search(text, start + size)
        if not sure:
            yield start, len(text)
            return
        yield start, sure.end()
        start = max(start + size, sure.start() - overlap)


_RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digests(ids: bytes, by_id: list[bytes]) -> tuple[int, str, str]:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(ids, by_id)).hexdigest()


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, by_id = rank_encoder(path)
    for batch in batches:
        for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            ids = [encoder.encode(text or "") for text in rows.column(1).to_pylist()]
            yield _result(rows.column(0), ids, by_id, with_ids)


def _result(keys: pa.Array, ids: list[bytes], by_id: list[bytes], with_ids: bool) -> pa.RecordBatch:
    n, first, second = zip(*[_digests(x, by_id) for x in ids], strict=True) if ids else ((), (), ())
    columns = {"doc_id": keys, "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(first, pa.string()),
               "decoded_sha256": pa.array(second, pa.string())}
    if with_ids:
        columns["ids"] = pa.array(ids, pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _split_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            text_key = hashlib.sha256(text.encode()).digest()
            spans = list(chunks(text, size))
            for i in range(0, len(spans), 64):
                some = spans[i:i + 64]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([key.as_py()] * len(some), batch.column(0).type),
                    "text_key": pa.array([text_key] * len(some), pa.binary()),
                    "start": pa.array([s for s, _ in some], pa.int64()),
                    "end": pa.array([e for _, e in some], pa.int64()),
                    "chunk": pa.array([text[s:e] for s, e in some], pa.string())})


def _encode_chunks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Replaces each chunk by its pieces' lengths in characters, their numbers of ids, and the ids."""
    encoder, _ = rank_encoder(path)
    for batch in batches:
        for rows in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
            lengths, counts, ids = [], [], []
            for chunk in rows.column(4).to_pylist():
                pieces = encoder.pieces(chunk)
                each = [encoder[piece] for piece in pieces]
                lengths.append(np.array([len(piece) for piece in pieces], "<u4").tobytes())
                counts.append(np.array([len(x) // 4 for x in each], "<u4").tobytes())
                ids.append(b"".join(each))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:4], *(pa.array(x, pa.binary()) for x in (lengths, counts, ids))],
                names=["doc_id", "text_key", "start", "end", "lengths", "counts", "ids"])


def _stitched(parts: list[dict]) -> bytes:
    """The ids of a text from its encoded chunks, each cut at the boundaries shared with its neighbours."""
    out, skip = [], 0
    for part, following in zip(parts, [*parts[1:], None], strict=True):
        at = part["start"] + np.r_[0, np.cumsum(np.frombuffer(part["lengths"], "<u4"), dtype=np.int64)]
        id_at = 4 * np.r_[0, np.cumsum(np.frombuffer(part["counts"], "<u4"), dtype=np.int64)]
        keep, next_skip = len(at) - 1, 0
        if following:
            right = following["start"] + np.r_[0, np.cumsum(np.frombuffer(following["lengths"], "<u4"), dtype=np.int64)]
            shared = np.intersect1d(at[:-1], right)[0]  # the last piece may be cut short, so its end is no boundary
            keep, next_skip = np.searchsorted(at, shared), np.searchsorted(right, shared)
        out.append(part["ids"][id_at[skip]:id_at[keep]])
        skip = next_skip
    return b"".join(out)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS, with_ids: bool = False) -> DataFrame:
    """Encodes every text and decodes it again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of
    the decoded bytes) and, with ``with_ids``, the ``ids`` themselves as bytes.
    A null text counts as empty; null and repeated ids are kept as they are, and
    other input columns are left out, so their names cannot clash.

    Texts of up to ``chunk_chars`` characters are encoded where they are read.
    Longer ones are cut into overlapping chunks that are spread over the cluster.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = next(f.dataType.simpleString() for f in rows.schema if f.name == "doc_id")
    schema = f"doc_id {key}, {_RESULT}" + ", ids binary" * with_ids
    length = F.coalesce(F.char_length("text"), F.lit(0))
    short = rows.where(length <= chunk_chars).mapInArrow(
        lambda batches: _encode_batches(batches, rank_file, with_ids), schema)

    def finish(table: pa.Table) -> pa.Table:
        _, by_id = rank_encoder(rank_file)
        parts = table.select(["start", "lengths", "counts", "ids"]).sort_by("start").to_pylist()
        copies = sum(part["start"] == 0 for part in parts)  # whole rows can repeat
        ids = _stitched(parts[::copies])
        return pa.Table.from_batches([_result(table.column("doc_id").combine_chunks()[:copies], [ids] * copies,
                                              by_id, with_ids)])

    pieces = rows.where(length > chunk_chars).mapInArrow(
        lambda batches: _split_batches(batches, chunk_chars),
        f"doc_id {key}, text_key binary, start long, end long, chunk string")
    encoded = pieces.repartition("text_key", "start").mapInArrow(
        lambda batches: _encode_chunks(batches, rank_file),
        f"doc_id {key}, text_key binary, start long, end long, lengths binary, counts binary, ids binary")
    return short.unionByName(encoded.groupBy("doc_id", "text_key").applyInArrow(finish, schema))
