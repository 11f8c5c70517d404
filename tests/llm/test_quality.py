"""The quality model: held-out accuracy, calibration and odd rows."""

from __future__ import annotations

import random

import numpy as np

from marquee.llm import quality


def _corpus():
    """Made up for the test: plain sentences, and shouted or repeated words."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(300)]
    texts, labels = [None, ""], [0, 0]
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.choice([20, 90]))
        good = i % 4 != 0
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 8 else words[:3] * 12
        texts.append(" ".join(words))
        labels.append(int(good))
    return texts, labels


def test_held_out_documents_are_told_apart(spark, documents):
    texts, labels = _corpus()
    known = spark.createDataFrame(
        [(i, label, 0) for i, label in enumerate(labels) if i % 7], "doc_id bigint, quality int, toxic int")
    rows = quality.score_documents(documents(texts), known).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score >= 0.3) == bool(labels[r.doc_id]) for r in rows if r.held_out and texts[r.doc_id]]
    assert len(held) > 50 and np.mean(held) > 0.95
    kept = quality.drop_poor(documents(texts), known)
    assert kept.columns == documents(texts).columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.score >= 0.3}


def test_tables_without_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.score_documents(documents([]), none).count() == 0
    assert [r.score for r in quality.score_documents(documents(["a", None]), none).collect()] == [0.5, 0.5]


def test_pooled_levels_rise():
    level = quality.pool_violators(np.array([0.1, 0.5, 0.3, 0.9, 0.8]), np.array([1, 1, 3, 1, 1]))
    assert np.allclose(level, [0.1, 0.35, 0.35, 0.85, 0.85])
