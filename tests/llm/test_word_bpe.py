"""Word-level BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rill.llm import word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = ["", " \n\t", "It's  we'LL 'S ’s", "İstanbul ΣΑΣ ǅ ﬁ", "é café 日本語 12½ 😀", "a" * 20_000,
             "\x00\x1f\x7f x", "<|endoftext|>one<|startoftext|> two<|endoftext|", "</w>", "don't stop " * 3000]


def expected(text: str) -> tuple[list[int], str]:
    library = word_bpe.word_encoder(VOCABULARY).library
    ids = library.encode(text, add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def check(texts: list[str]) -> None:
    encoder = word_bpe.word_encoder(VOCABULARY)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert (np.frombuffer(ids, "<u4").tolist(), encoder.decode(ids)) == expected(text), text[:50]


def test_every_character():
    check([f"a{chr(c)}B {chr(c)}" for c in range(0x20000) if not 0xD800 <= c < 0xE000])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aaeinorstthhl wA'1é!"), max_size=60), max_size=8))
def test_invented_words(texts):
    check(texts)


def test_proposals_that_hold_are_not_merged_again():
    encoder = word_bpe.WordEncoder(VOCABULARY)
    encoder.encode(["the cat sat on the mat"])
    assert encoder.merged_words == 0
    encoder.encode(["isshrh"])  # the longest match takes other tokens than merging does
    assert encoder.merged_words > 0


def test_full_table_of_words(monkeypatch):
    monkeypatch.setattr(word_bpe, "KNOWN_WORDS", 3)
    encoder = word_bpe.WordEncoder(VOCABULARY)
    for text in ("one two three four", "five one", "six two seven eight nine", "one nine", "<|endoftext|> four"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected(text)[0]


@pytest.mark.parametrize("with_ids", [False, True])
def test_documents(spark, with_ids):
    texts = [*ODD_TEXTS, None]
    docs = spark.createDataFrame([(i % 9 or None, text, "x") for i, text in enumerate(texts)],
                                 "id long, body string, ids string")
    found = word_bpe.encode_documents(docs, VOCABULARY, "id", "body", with_ids=with_ids).collect()
    want = []
    for i, text in enumerate(texts):
        ids, decoded = expected(text or "")
        raw = struct.pack(f"<{len(ids)}I", *ids)
        want.append((i % 9 or None, len(ids), hashlib.sha256(raw).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest(), *((raw, decoded) if with_ids else ())))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert word_bpe.encode_documents(docs.limit(0), VOCABULARY, "id", "body").count() == 0
