"""Phrases against a count of every phrase; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from commentlens.llm import collocations


def mined(rows, min_count, per_lang):
    n, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[a:a + k]) for k in range(1, 5) for a in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {p[a:b] for p in frequent for a in range(len(p)) for b in range(a + 2, len(p) + 1)
                  if b - a < len(p) and 100 * count[p] >= 80 * count[p[a:b]]}
        rows = []
        for p in frequent - inside:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, at, p.decode(), -a, left, right, n[lang], -score)
                  for at, (score, a, p, left, right) in enumerate(sorted(rows)[:per_lang], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Few words that often meet, odd characters among them; one pair follows itself very often."""
    rng = random.Random(11)
    words = ["New", "york", "city", "the", "the", "of", "é", "漢", "\x1f", " ", "#x", "a b", "W9", "-"]
    rows = [(rng.choice(["en", "de", None, "x y"]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r"]) for _ in range(rng.randint(0, 60))))
        for _ in range(400)]
    return rows + [("en", "is on " * 3_000), ("en", None), (None, ""), ("en", " \t.,"), ("de", "rare words only here")]


@pytest.mark.parametrize("task", [collocations.TASK_SUFFIXES, 400])
def test_phrases_equal_brute_force(spark, monkeypatch, texts, task):
    """Also when most beginnings are too common for one task."""
    monkeypatch.setattr(collocations, "TASK_SUFFIXES", task)
    docs = spark.createDataFrame([(*r, 1, "n") for r in texts], "lang string, text string, n int, phrase string").repartition(4)
    for min_count, per_lang in ((30, 2_000), (3, 40)):
        found = collocations.find_collocations(docs, min_count, per_lang).collect()
        assert sorted(tuple(r) for r in found) == mined(texts, min_count, per_lang)


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
