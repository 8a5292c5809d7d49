"""The whole pipeline on a small corpus made up for the test, secrets and toxic words included."""

import os
import random

import pandas as pd
import pytest

import corpus_pipeline

VOCABULARY = "amber birch cedar delta ember fjord grove heath inlet knoll lagoon marsh north ocean pine quarry ridge shore tide vale".split()


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """600 texts: every fifth toxic, every tenth with a secret, a group of copies, null and empty texts, a repeated row."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(VOCABULARY) + rng.choice("aeiou") for _ in range(60)]
        toxic = i % 5 == 0
        text = " ".join(words + ["grumblewort"] * toxic + ["token = abcdefgh1234"] * (i % 10 == 1))
        rows.append((i, text, "en", "ab"[i % 2], len(text), "kept"))
        labels.append((i, 1, int(toxic)))
    rows += [(i, rows[3][1], "en", "a", rows[3][4], "kept") for i in range(600, 640)]
    rows += [(700, None, None, None, None, "kept"), (701, "", "en", "a", 0, "kept"), rows[7]]
    folder = tmp_path_factory.mktemp("corpus")
    pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "n_chars", "extra"]).to_parquet(os.path.join(folder, "documents.parquet"))
    pd.DataFrame(labels, columns=["doc_id", "quality", "toxic"]).to_parquet(os.path.join(folder, "labels.parquet"))
    return str(folder)


def test_every_stage_takes_effect(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, root))
        after[name] = docs
        assert name == "packing" or docs.columns == columns
    left = {r["doc_id"] for r in after["toxicity"].collect()}
    assert not left & set(range(0, 600, 5)) and left >= {i for i in range(600) if i % 5} | {700, 701}
    groups = [r["doc_id"] for r in after["near_duplicates"].collect()]
    assert 3 in groups and not set(groups) & set(range(600, 640)) and {1, 2, 4, 700, 701} <= set(groups)
    texts = [r["text"] for r in after["secrets"].where("text is not null").collect()]
    assert not any("abcdefgh1234" in t for t in texts) and sum("[secret]" in t for t in texts) == 60
    assert {r["source"] for r in after["mixing"].select("source").distinct().collect()} == {"a", "b"}
    per_sequence = after["packing"].groupBy("sequence_id").sum("length").toPandas()
    assert per_sequence["sum(length)"].max() <= 4096
    assert {r["doc_id"] for r in after["packing"].collect()} == {r["doc_id"] for r in after["mixing"].collect()}


def test_an_empty_corpus_gives_no_sequences(spark, root, scratch_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
