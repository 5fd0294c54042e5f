"""The corpus pipeline, stage by stage, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score long"
GOOD = "the river ran past old stone houses while people talked about weather bread and work in the morning".split()
BAD = "buy now click free win cash prize $$$ offer best cheap deal !!! hot".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = lambda some, n: " ".join(rng.choice(some) + rng.choice(["", "s", "ed"]) for _ in range(n))
    texts = [words(BAD if i % 4 == 0 else GOOD, 60) for i in range(160)]
    passage = " ".join(f"passage{i}" for i in range(20))
    texts[1] = texts[5] = words(GOOD, 80)  # copies
    texts[9], texts[13] = f"{texts[9]} {passage} {texts[9][:40]}", f"{texts[13]} {passage}"
    texts[17] += " write to jane.doe@example.org or +1 555 010 9999"
    rows = [(i, text, "en", "web", len(text), 7) for i, text in enumerate(texts)]
    rows += [(900, None, None, None, None, None), (901, "", "en", "web", 0, 7), (902, "word " * 40_000, "en", "web", 200_000, 7)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 160, 2)] + [(i, 1, 0) for i in range(1, 160, 4)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_keep_the_columns_and_clean_documents(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = STAGES[name](spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    kept = {row.doc_id: row for row in found.collect()}
    texts = {row.doc_id: row.text for row in docs.collect()}
    clean = [i for i in range(160) if i % 4 and i not in (1, 5, 9, 13, 17)]
    assert sum(i in kept for i in clean) >= 0.95 * len(clean)
    if name == "quality classifier":
        assert sum(i in kept for i in range(0, 160, 4)) <= 4
    else:
        assert all(kept[i].text == texts[i] for i in clean if i in kept)
    if name == "near-duplicates":
        assert 1 in kept and 5 not in kept
    if name == "repeated passages":
        assert "passage7" in kept[9].text and "passage7" not in kept[13].text
        assert kept[13].n_chars == len(kept[13].text)
    if name == "personal data":
        assert kept[17].text.endswith("write to <email> or <phone>")


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_empty_tables(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert STAGES[name](spark, docs, folder).count() == 0


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    documents = pieces.select("doc_id").distinct().count()
    assert 100 < documents < 160
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.where("n > 1024").count() == 0
