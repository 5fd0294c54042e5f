"""Encoding and decoding with a word-level BPE vocabulary: speculate, verify, and merge only where needed.

Texts are normalised and split into words, whose ids are kept in a bounded table.
New words are encoded many at a time:

1. A greedy longest match proposes the tokens of every word.
2. Each pair of neighbouring tokens is verified, all pairs at once. Merges apply
   in the order of their ranks, so the state of the text around a boundary can be
   wound back merge by merge. The boundary holds unless, in one of these states,
   the two symbols beside it would have merged with each other first. Tokens whose
   boundaries all hold are what merging yields.
3. Words with a boundary that does not hold are merged exactly.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.bpe import BYTE_CHARS
from rill.llm.shipping import ship

NEVER = np.iinfo(np.int64).max
KNOWN_WORDS, LONG_WORD = 400_000, 64

# Characters up to U+017F are in composed form already, and their lower case stays among them, but for U+0130.
_BEYOND = re.compile("[^\x00-įı-ſ]")
_LETTERS, _NUMBERS, _SPACES = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_PLAIN = re.compile("[!-~]+")
_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


def spelled(word: str) -> str:
    """A word as byte-level vocabularies write it, with one character for a byte."""
    return word.encode().decode("latin-1").translate(BYTE_CHARS)


class Merges:
    """The merge rules of a vocabulary as arrays: how each token was made, and the rank of each pair."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocab.values()) + 1
        left, right = (np.array([vocab[pair[i]] for pair in merges], np.int64) for i in (0, 1))
        made = np.array([vocab["".join(pair)] for pair in merges], np.int64)
        self.made_at = np.full(size, -1)  # single characters were never merged
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.made_at[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        pairs = left << 32 | right
        self.rank_order = np.argsort(pairs)
        self.pairs = pairs[self.rank_order]
        # Proposed are only tokens that merging their own text yields: made in one way, of parts that are so made and
        # that meet at a boundary which holds until then.
        sound = np.bincount(made, minlength=size) < 2
        whole = self.holds(left, right, np.arange(len(made)))
        for token, a, b, holds in zip(*(x.tolist() for x in (made, left, right, whole)), strict=True):
            sound[token] &= holds and sound[a] and sound[b]
        self.sound = sound

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of tokens, or ``NEVER``."""
        if not len(self.pairs):
            return np.full(len(left), NEVER)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_order[at], NEVER)

    def holds(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging keeps each pair of neighbouring tokens apart, or does so before the rank ``until``."""
        x, y = left.copy(), right.copy()
        x_end = np.full(len(x), NEVER) if until is None else until.copy()  # when x becomes part of a longer symbol
        y_end, holds, open_ = x_end.copy(), np.ones(len(x), bool), np.arange(len(x))
        while len(open_):
            a, b = x[open_], y[open_]
            rank = self.ranks(a, b)
            # Of equal pairs the leftmost merges first: x with its left neighbour before x with y, x with y before y
            # with its right neighbour.
            clash = (rank < x_end[open_]) & (rank <= y_end[open_])
            holds[open_[clash]] = False
            made_a, made_b = self.made_at[a], self.made_at[b]
            undo_a = made_a > made_b
            i, j = open_[undo_a], open_[~undo_a]
            x_end[i], x[i] = made_a[undo_a], self.right[a[undo_a]]
            y_end[j], y[j] = made_b[~undo_a], self.left[b[~undo_a]]
            open_ = open_[~clash & (np.maximum(made_a, made_b) >= 0)]
        return holds


class WordEncoder:
    """Encodes texts with a vocabulary file of the tokenizers library whose words end in a suffix."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], content["added_tokens"]
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens must match the text as it stands")
        self.library = Tokenizer.from_file(path)
        self.suffix, self.vocab = model["end_of_word_suffix"], model["vocab"]
        self.merges = Merges(self.vocab, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                                          for m in model["merges"]])
        self.added = {t["content"]: t["id"] for t in added}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if added else None
        end = len(self.suffix)
        single = lambda token: len(token.removesuffix(self.suffix)) == 1
        sound = {t: i for t, i in self.vocab.items()
                 if self.merges.sound[i] and (self.merges.made_at[i] >= 0 or single(t))}
        self.last = {t[:-end]: i for t, i in sound.items() if t.endswith(self.suffix)}
        self.inner = {t: i for t, i in sound.items() if not t.endswith(self.suffix)}
        self.longest = max(map(len, self.last))
        self.lengths: dict[str, list[int]] = {}  # of the tokens that begin with four characters, the longest first
        for token in sorted((t for t in self.inner if len(t) > 3), key=len, reverse=True):
            lengths = self.lengths.setdefault(token[:4], [])
            if len(token) not in lengths:
                lengths.append(len(token))
        self.tokens = [""] * (1 + max(*self.vocab.values(), *self.added.values()))
        for token, i in (self.vocab | self.added).items():
            self.tokens[i] = token
        if any(chr(char) + end not in self.vocab for char in BYTE_CHARS.values() for end in ("", self.suffix)):
            raise ValueError("the vocabulary lacks a token for a byte")
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.merged_words = 0

    def propose(self, word: str) -> list[int]:
        """The longest tokens from left to right."""
        out, at, n, inner, last, lengths = [], 0, len(word), self.inner, self.last, self.lengths
        while True:
            if n - at <= self.longest and (token := last.get(word[at:])) is not None:
                out.append(token)
                return out
            for length in (*lengths.get(word[at:at + 4], ()), 3, 2, 1):
                if at + length < n and (token := inner.get(word[at:at + length])) is not None:
                    break
            out.append(token)
            at += length

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit bytes."""
        words = [word if _PLAIN.fullmatch(word) else spelled(word) for word in words]
        tokens = [self.propose(word) for word in words]
        ids = np.fromiter((i for each in tokens for i in each), np.int64)
        of = np.repeat(np.arange(len(words)), [len(each) for each in tokens])
        pairs = np.flatnonzero(of[1:] == of[:-1])
        failing = np.unique(of[pairs[~self.merges.holds(ids[pairs], ids[pairs + 1])]]).tolist()
        self.merged_words += len(failing)
        for i in failing:
            tokens[i] = [token.id for token in self.library.model.tokenize(words[i])]
        raw = np.fromiter((i for each in tokens for i in each), "<u4").tobytes()
        ends = (4 * np.cumsum([len(each) for each in tokens], dtype=np.int64)).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def words(self, text: str) -> list[str]:
        """The words of a text, and its added tokens, which begin with a space here."""
        sections = self.split_added.split(text) if self.split_added else [text]
        out = []
        for i, section in enumerate(sections):
            if i % 2:
                out.append(" " + section)
            elif _BEYOND.search(section):
                normal = self.library.normalizer.normalize_str(section)
                out += [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]
            else:
                out += _WORDS.findall(section.lower())
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit bytes."""
        if not self.ids or len(self.ids) > KNOWN_WORDS:
            self.older = self.ids
            self.ids = {" " + text: np.array([i], "<u4").tobytes() for text, i in self.added.items()}
        split = [self.words(text) for text in texts]
        new = set().union(*split).difference(self.ids)
        self.ids.update((word, self.older[word]) for word in new.intersection(self.older))
        new = list(new.difference(self.older))
        self.ids.update(zip(new, self.encode_words(new), strict=True))
        out = [b"".join(map(self.ids.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONG_WORD:
                del self.ids[word]
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of some ids, parted by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _encode(batches: Iterable[pa.RecordBatch], path: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    for batch in batches:
        for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
            found = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
            decoded = [encoder.decode(ids) for ids in found]
            digests = [[hashlib.sha256(x).hexdigest() for x in some] for some in (found, map(str.encode, decoded))]
            columns = {"doc_id": rows.column(0), "n_tokens": pa.array([len(ids) // 4 for ids in found], pa.int64()),
                       "ids_sha256": pa.array(digests[0], pa.string()),
                       "decoded_sha256": pa.array(digests[1], pa.string())}
            if with_ids:
                columns |= {"ids": pa.array(found, pa.binary()), "decoded": pa.array(decoded, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Encodes every text and decodes it again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of
    the decoded text in UTF-8) and, with ``with_ids``, ``ids`` as bytes and the
    ``decoded`` text. Decoding writes the tokens one after the other, parted by
    spaces. Added tokens of the vocabulary count where a text spells them out.

    A null text counts as empty and has no tokens. Null and repeated ids are kept
    as they are; other input columns are left out, so their names cannot clash.
    Each text is encoded whole, in the task that reads it.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        lambda batches: _encode(batches, vocabulary, with_ids),
        f"doc_id {rows.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids binary, decoded string" * with_ids)
