"""The corpus pipeline on a small corpus made up for the test, and without labels."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in ("ca", "lo", "mi", "te", "su", "ra", "bo") for b in ("la", "ne", "ro", "ti", "pu", "de") for c in ("s", "r", "no", "va", "lhe", "m")]


@pytest.fixture
def corpus(spark, scratch):
    rng = random.Random(2)

    def text(n=60):
        return " ".join(rng.choices(WORDS, k=n))

    question, base = text(30), text(200)
    texts = {k: text() for k in range(12)} | {20: base, 21: base.upper(), 22: base.replace(base.split()[100], "outra", 1),
                                              30: f"{text()} {question} {text()}", 40: None, 41: ""}
    spark.createDataFrame([(k, t, "pt") for k, t in texts.items()], "doc_id long, text string, lang string").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, texts


def test_each_stage_drops_what_it_should_and_no_more(spark, corpus):
    root, texts = corpus
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    # Without labels nothing is toxic. One copy stays of each group, and the leaked question goes.
    assert len(set(got) & {20, 21, 22}) == 1 and len(set(got) & {40, 41}) == 1 and 30 not in got
    assert set(range(12)) <= set(got) and len(got) == 14
    assert all(r.restored for r in got.values())
