"""Benchmark passages against a brute-force search; all texts are made up for the tests."""

import random

import pytest

from commentlens.llm import contamination


def brute_force(text, items, window):
    """Matched words of ``text`` by trying every window of every item at every place."""
    words, hit, ids = (text or "").lower().split(), set(), set()
    for item_id, item in items:
        own = (item or "").lower().split()
        size = min(window, len(own))
        windows = {tuple(own[at:at + size]) for at in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                ids |= {item_id} - {None}
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("window", [1, 2, 5, 6, 13])
def test_repetitive_texts_equal_brute_force(window):
    rng = random.Random(window)
    for letters in ("a", "ab", "abcd"):

        def text(most, letters=letters):
            return " ".join(rng.choices(letters, k=rng.randint(0, most)))

        items = [(str(k % 20), text(3 * window)) for k in range(25)]
        matcher = contamination.build_matcher([(k, t.encode()) for k, t in items], window)
        for _ in range(60):
            doc = text(60)
            runs, ids = matcher.scan(doc.encode().split())
            assert (len(doc.split()), sum(end - first for first, end in runs), sorted(ids)) == brute_force(doc, items, window)


def test_blocks_and_long_items_equal_brute_force(spark, monkeypatch):
    """One block or many, items cut or whole: repeated rows, null ids and null texts included."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    source = rng.choices(words, k=2_000)

    def cut(size):
        at = rng.randrange(len(source) - size)
        return " ".join(source[at:at + size])

    items = [(f"i{k % 30}", cut(rng.choice([3, 12, 13, 14, 60]))) for k in range(40)]
    items += [("long", " ".join(source[:700])), (None, cut(40)), ("none", None), ("i1", "")]
    texts = [" ".join((cut(rng.choice([5, 13, 30])), *rng.choices(words, k=9), cut(20))) for _ in range(60)]
    texts += [None, "", texts[0], texts[0], " ".join(source)]
    docs = spark.createDataFrame([(k // 2, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted((k // 2, *brute_force(t, items, 13)) for k, t in enumerate(texts))
    monkeypatch.setattr(contamination, "PIECE_WORDS", 50)
    for block_bytes in (contamination.BLOCK_BYTES, 3_000):
        rows = contamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows) == expected
