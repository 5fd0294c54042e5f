"""Near-duplicate operators against comparisons of all pairs."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import cloudpickle

from rill.llm import components, simhash, suffix_dedup, vector_dedup


def reachable(n, linked, names):
    """The smallest name that each of n items reaches."""
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    known = {r: [names[i] for i in range(n) if root[i] == r and names[i] is not None] for r in set(root)}
    return [min(known[r], default=None) for r in root]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (1, 0)]
    found = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_words_two_bits_apart_share_a_golay_key():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 300)
    near = words ^ (1 << rng.integers(0, 23, 300)) ^ (1 << rng.integers(0, 23, 300))
    keys = [set() for _ in range(600)]
    for row, key in zip(*simhash.golay_keys(np.r_[words, near]), strict=True):
        keys[row].add(key)
    assert all(keys[i] & keys[i + 300] for i in range(300)) and max(map(len, keys)) <= 6


@pytest.mark.parametrize("size", [300, 5000])
def test_groups_link_small_and_large(size):
    rng = np.random.default_rng(size)
    prints = np.unique(np.r_[rng.integers(0, 2**63, size, np.uint64), np.uint64(1) << np.arange(60, dtype=np.uint64)])
    label = simhash.link_group(prints)
    single = np.isin(prints, np.uint64(1) << np.arange(60, dtype=np.uint64))
    assert set(label[single]) == {1} and (label[~single] == prints[~single].view(np.int64)).all()


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijkl") * rng.randint(1, 4) for _ in range(80)] for _ in range(6)]
    texts = [" ".join(w if rng.random() > 0.01 else "zz" for w in rng.choice(base)) for _ in range(80)]
    texts += ["", None, " \t", "One", "one", "ONE\ntwo"]
    ids = [*range(10, 10 + len(texts) - 1), None]
    docs = spark.createDataFrame(list(zip(ids, texts, texts, ids, strict=True)),
                                 "doc_id long, text string, print string, _other long")
    prints = [simhash.fingerprint(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = zip(ids, [f"{p:016x}" for p in prints], reachable(len(texts), linked, ids), strict=True)
    found = simhash.near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    firsts = {r.component_id for r in found}
    assert {r.doc_id for r in kept.collect()} - {None} == firsts - {None}


def brute_removed(docs, length):
    """docs: (id, bytes). Removed mask of each document."""
    out = []
    for own, data in docs:
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if any(other < own and data[p:p + length] in text for other, text in docs):
                gone[p:p + length] = b"\1" * length
        out.append(bytes(gone))
    return out


@pytest.mark.parametrize("length,split_blocks", [(32, 512), (50, 512), (32, 2), (50, 1)])
def test_repeated_passages_equal_brute_force(spark, length, split_blocks, monkeypatch, request):
    """With few blocks to a bucket, shared buckets are split into single suffixes."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", 50)
    monkeypatch.setattr(suffix_dedup, "ship", lambda spark: None)
    cloudpickle.register_pickle_by_value(suffix_dedup)  # so that the workers see these settings too
    request.addfinalizer(lambda: cloudpickle.unregister_pickle_by_value(suffix_dedup))
    monkeypatch.setattr(suffix_dedup, "SPLIT_BLOCKS", split_blocks)
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [letters(n) for n in (31, 49, 50, 90, 300)]
    texts = [letters(20) + rng.choice(shared) + letters(30) + rng.choice(shared) for _ in range(30)]
    texts += ["", None, "a" * 400, "a" * 200 + "b", shared[4], shared[4]]
    ids = [*range(len(texts) - 1), 3]  # the last id occurs twice
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in zip(ids, texts, strict=True)],
                                 "doc_id long, text string, key long, block string")
    rows = [(i, (t or "").encode()) for i, t in zip(ids, texts, strict=True)]
    want = []
    for (own, data), gone in zip(rows, brute_removed(rows, length), strict=True):
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        want.append((own, len(data), sum(gone), len([x for x in gone.split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.repeated_passages(docs, length=length).collect())) == sorted(want)
    cut = suffix_dedup.remove_repeats(docs, length=length)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_a_common_phrase_fills_no_bucket(monkeypatch):
    """Every document has the same 40 bytes between others of its own, so each makes runs with the phrase's bucket."""
    rng, parts = random.Random(1), 3
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n)).encode()
    blocks = [pa.table({"block": [b] * 20, "key": [20 * b + i for i in range(20)],
                        "text": [letters(60) + b"a phrase that every document has got in" + letters(60) for _ in range(20)]})
              for b in range(10)]

    def sent(split_blocks: int) -> list[int]:
        monkeypatch.setattr(suffix_dedup, "SPLIT_BLOCKS", split_blocks)
        told = pa.concat_tables([suffix_dedup._announce(block, 50, parts) for block in blocks])
        shared = pa.concat_tables([suffix_dedup._shared(told.filter(pc.equal(told["part"], part)))
                                   for part in range(parts)])
        return [bucket for number, block in enumerate(blocks) for packed in suffix_dedup._send_runs(
            block, shared.filter(pc.equal(shared["block"], number)), 50, parts).column("buckets").to_pylist()
            for bucket in np.frombuffer(packed, "<u4").tolist()]

    assert max(Counter(sent(1000)).values()) > 50
    assert max(Counter(sent(1)).values()) <= 20  # what is left is in one block


def test_a_cover_sample_resolves_ties():
    differences = {(a - b) % suffix_dedup.PERIOD for a in suffix_dedup.COVER for b in suffix_dedup.COVER}
    assert differences == set(range(suffix_dedup.PERIOD))


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_vector_links_equal_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((8, 20))
    vectors = [(centres[i % 8] + 0.25 * rng.standard_normal(20)).tolist() for i in range(120)]
    rows = [(i, v, i % 16 // 8) for i, v in enumerate(vectors)]
    rows += [(200, vectors[3], 0), (201, [2 * x for x in vectors[3]], 0), (202, vectors[3], None), (203, None, 0),
             (204, [0.0] * 20, 0), (205, [float("nan")] * 20, 0), (206, [None, *vectors[3][1:]], 0), (207, [], 0),
             (208, [1.0, 2.0], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int")
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v
              and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = [(a, b) for a in usable for b in usable if b < a and rows[a][2] == rows[b][2]
              and len(rows[a][1]) == len(rows[b][1]) and cosine(rows[a][1], rows[b][1]) >= 0.93]
    assert len(linked) > 100
    component = reachable(len(rows), linked, [r[0] for r in rows])
    want = [(r[0], sum(i in pair for pair in linked), component[i], r[0] == component[i]) for i, r in enumerate(rows)]
    found = vector_dedup.near_duplicate_vectors(table, tile_rows=tile_rows).collect()
    assert sorted(map(tuple, found)) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert suffix_dedup.repeated_passages(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(vectors).count() == 0
