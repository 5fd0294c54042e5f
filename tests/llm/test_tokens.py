"""Encoding, the token store and packing against the tokenizer libraries."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from rill.llm import bpe, packing, token_store

LONG = "wörter und Wörter, it's 12 o'clock!  \n" * 60
CHINESE, NUMBERS, HINDI = "天地玄黄，宇宙洪荒。" * 40, "12.5\t-7\n3,000 ½ " * 40, "यह 'एक' वाक्य है। " * 40
TEXTS = ["", None, "a", "  two  spaces \n\n", "it's we'll I'M", "日本語 текст 🙂", "<|endoftext|> x", LONG, "x" * 5000, CHINESE, NUMBERS, HINDI]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def docs(spark):
    rows = [(i, text, "n", i) for i, text in enumerate(TEXTS)] + [(7, LONG, "n", 7), (None, "no id", "n", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids long")


def expected_ids(text, end):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.mark.parametrize("chunk_chars", [40, 300, 16_384])
def test_encoding_equals_the_library_and_decodes_to_the_text(docs, chunk_chars):
    import base64

    import tiktoken

    with open(path("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines)}
    library = tiktoken.Encoding("x", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for row in docs.collect():
        ids = np.array(library.encode_ordinary(row.text or ""), "<u4").tobytes()
        want.append((str(row.doc_id), len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256((row.text or "").encode()).hexdigest()))
    found = bpe.encode_documents(docs, path("byte_bpe_50k.tiktoken"), chunk_chars=chunk_chars)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == sorted(want)


@pytest.mark.parametrize("text", [LONG, CHINESE, NUMBERS, HINDI])
def test_long_texts_of_any_script_are_cut(text):
    spans = list(bpe.chunks(text, 50, 10))
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    assert all(end - start <= 80 for start, end in spans)


def test_store_returns_each_document_by_key(spark, docs, scratch):
    uri = f"{scratch}/store"
    token_store.write_store(docs, uri, path("byte_bpe_50k.json"), keys_per_part=3)
    found = token_store.read_documents(spark, uri, spark.createDataFrame([(7,), (2,), (None,), (99,)], "k long"), True)
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start, want = 0, []
    for row in order:
        ids = expected_ids(row.text, 2)
        if row.doc_id in (7, 2, None):
            want.append((str(row.doc_id), start, len(ids) // 4, zlib.crc32(ids), ids))
        start += len(ids) // 4
    assert sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in found.collect()) == sorted(want)


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(token_store.mix(np.arange(5000, dtype=np.uint64)))
    perfect = token_store.PerfectHash.from_bytes(*token_store.PerfectHash.build(keys).to_bytes())
    assert sorted(perfect.numbers(keys)) == list(range(5000))


def test_packing_places_every_id_once(docs):
    pieces = packing.pack_documents(docs, path("byte_bpe_50k.json"), size=64, with_ids=True).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.doc_tokens, p.start)):
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        texts.setdefault(p.doc_id, []).append(bytes(p.ids))
    for row in docs.collect():
        if row.doc_id != 7:  # occurs twice
            assert b"".join(texts[row.doc_id]) == expected_ids(row.text, 0)
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_packing_wastes_at_most_one_window_a_task():
    packer, rng, full = packing.LevelPacker(128, max_open=8), np.random.default_rng(1), []
    sizes = rng.integers(60, 128, 500)
    for doc, size in enumerate(sizes):
        full += packer.place(doc, 0, b"\0" * (4 * int(size)))
    windows = full + packer.finish()
    filled = [sum(len(ids) // 4 for _, _, ids in window) for window in windows]
    assert sum(filled) == sizes.sum() and sum(f < 128 for f in filled) <= 1


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(empty, path("byte_bpe_50k.tiktoken")).count() == 0
    assert packing.pack_documents(empty, path("byte_bpe_50k.json")).count() == 0
    token_store.write_store(empty, f"{scratch}/empty", path("byte_bpe_50k.json"))
    assert token_store.read_documents(spark, f"{scratch}/empty", empty).count() == 0
