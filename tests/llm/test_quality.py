"""The quality classifier on texts made up for the tests."""

import random

import numpy as np

from commentlens.llm import quality

WORDS = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)]


def texts(kind, n, seed):
    """Prose, or shouting, or one word over and over."""
    rng = random.Random(seed)
    for _ in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        if kind == "prose":
            yield " ".join(words) + "."
        else:
            yield "!! ".join(words).upper() if rng.random() < 0.5 else " ".join([words[0]] * 30)


def labelled(spark, n, seed):
    rows = [(1, t) for t in texts("prose", n, seed)] + [(0, t) for t in texts("poor", n, seed + 1)]
    return spark.createDataFrame([(k, t, q, 0.5) for k, (q, t) in enumerate(rows)],
                                 "doc_id long, text string, quality int, score double").repartition(3)


def test_held_out_accuracy(spark):
    rows, others = labelled(spark, 150, 1), labelled(spark, 60, 9)
    model = quality.train(rows, rows.select("doc_id", "quality"))
    found = quality.score_texts(others, model).join(others.select("doc_id", "quality"), "doc_id").collect()
    assert len(found) == 120 and sum((r.score >= 0.5) == (r.quality == 1) for r in found) >= 117


def test_odd_texts_and_labels(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 500_000), (3, "\x00é漢\n\n"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1), (9, 0)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        found = quality.score_texts(odd, quality.train(odd, given)).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1
    assert quality.score_texts(odd.limit(0), quality.train(odd.limit(0), labels)).isEmpty()


def test_walking_all_trees_equals_walking_each():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 6))
    model = quality.grow_trees(rows, (rows[:, 2] * rows[:, 4] > 0).astype(float), trees=15)
    for row, score in zip(rows, model.score(rows), strict=True):
        total = model.bias
        for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves, strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-12
    assert ((model.score(rows) > 0.5) == (rows[:, 2] * rows[:, 4] > 0)).mean() > 0.9
