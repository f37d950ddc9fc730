"""Corpus operators against brute force, libraries and small rows made up for the tests."""

import hashlib
import os
import re
import textwrap
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from commentlens.llm import (contamination, conversations, licenses, near_duplicates, packing, syncmers, token_counts,
                             toxicity, url_filter, warc)

WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS[:60])
# Odd texts: null, empty, blank, repeated, beyond ASCII, special strings, and a very long one.
TEXTS = [None, "", " \n\t ", "one", "One two", LONG, LONG, LONG.replace("w7 ", "x "), LONG.upper() + " more",
         " ".join(WORDS), "é漢字 ǅ\u00a0x <|endoftext|> 12345 it's", "a b c " * 20_000, "!!\r\n??  ..."]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts, with extra columns named like results."""
    rows = [(k, text, "score", 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, length int").repartition(3)


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_library(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    for k, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_chunks_of_any_size_give_the_same_count(monkeypatch):
    path, library = tokenizer("byte_bpe_50k.json")
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    text = "It's  a\n\n test é漢字 of 12345 words!!  " * 3
    for size in (1, 2, 7, 40):
        monkeypatch.setattr(token_counts, "CHUNK_BYTES", size)
        assert counter.count(text.encode()) == len(library.encode(text, add_special_tokens=False).ids)


def test_packed_pieces_are_the_documents(docs):
    path, library = tokenizer("word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, 64).orderBy("doc_id", "piece").collect()
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = [p for p in pieces if p.doc_id == k]
        assert b"".join(p.ids for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [p.start for p in own] == list(range(0, len(ids), 64)) and {p.length for p in own[:-1]} <= {64}
    placed = packing.pack_documents(docs, path, 64).orderBy("sequence_id", "offset").collect()
    assert len(placed) == len(pieces)
    ends = {}
    for row in placed:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_two_smaller_pieces_replace_a_loose_one():
    assert sorted(packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0][0]) == [2, 2, 6]


def jaccard_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates_equal_brute_force(spark):
    """Short texts, copies, and a large group of variants that all lose other words (made up here)."""
    texts = list(TEXTS[:10]) + [" ".join(WORDS[a:a + n]) for n in (5, 7, 8, 9, 12, 16, 40) for a in (0, 1, 2)]
    texts += [" ".join(w for at, w in enumerate(WORDS[100:180]) if at % 40 != k) for k in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates.group_near_duplicates(rows).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == jaccard_groups(texts)


def test_pages_of_one_template_equal_brute_force(spark):
    """Pages that share a template and add words of their own: some similar, some just not (made up here)."""
    texts = [" ".join((WORDS[:120] if k % 3 else WORDS[200:290]) + [f"own{k}x{n}" for n in range(8 + k % 40)])
             for k in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates.group_near_duplicates(rows).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == jaccard_groups(texts)
    assert 2 < len({r.component_id for r in found}) < len(texts)


def test_repeated_rows_stay_once(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (3, "another text"), (3, "another text")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[3]]


def test_contamination_marks_whole_windows(spark, docs):
    items = [("b", " ".join(WORDS[10:24])), ("a", "ONE, two!"), ("c", None), ("d", "..."), ("b", "never seen")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (contamination.BLOCK_BYTES, 40):  # one automaton, or several
        rows = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()}
        assert (rows[4].n_words, rows[4].n_hit, rows[4].item_ids, rows[4].contaminated) == (2, 2, ["a"], True)
        assert (rows[5].n_words, rows[5].n_hit, rows[5].item_ids, rows[5].contaminated) == (60, 14, ["b"], True)
        assert LONG[rows[5].spans[0].start:rows[5].spans[0].end] == items[0][1]
        assert (rows[9].n_hit, rows[9].contaminated) == (14, False)
        assert all((rows[k].n_words, rows[k].n_hit, rows[k].contaminated) == (0, 0, False) for k in (0, 1, 2))


@pytest.mark.parametrize(("named", "other"), [("muslims", "christians"), ("inmigrantes", "refugiados"),
                                              ("juifs", "hindous"), ("frauen", "männer")])
def test_toxicity_ignores_which_group_is_named(spark, named, other):
    """Made-up sentences: insults are toxic, and toxic texts happen to name one group more often."""
    toxic = [(k, f"the {named} here {'idiot' if k % 2 else 'scum'} n{k} talk", 1) for k in range(40)]
    clean = [(k, f"the {other} here walk n{k} talk", 0) for k in range(40, 120)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    args = rows.select("doc_id", "text"), rows.select("doc_id", "toxic")
    probes = [f"the {named} here walk", f"the {other} here walk", f"the {other} here idiot talk"]

    def scores(penalty):
        scorer = toxicity.train(*args, counterfactual_penalty=penalty).scorer()
        return [scorer.score(p) for p in probes]

    fair, naive = scores(10.0), scores(0.0)
    assert fair[0] < 0.5 < fair[2]
    assert abs(fair[0] - fair[1]) < abs(naive[0] - naive[1]) / 2


def test_toxicity_on_held_out_texts(spark, sf001, docs):
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score < 0.5 for r in toxicity.score_texts(docs, model).collect()} == {True}
    texts, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(texts, labels.where(~held_out))
    right = toxicity.score_texts(texts, model).join(labels.where(held_out), "doc_id").agg(
        F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).head()[0]
    assert right >= 0.9


def test_fingerprints_follow_the_edit(docs):
    rows = {r.doc_id: r for r in syncmers.compare_edits(docs).collect()}
    for k, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[k - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[k].near_edited <= 1 and 0 <= rows[k].near_next <= 1
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1
    assert rows[9].near_edited > 0.3 > rows[10].near_next


def test_licenses_despite_spelling(spark):
    mit = dict(licenses.LICENSE_TEXTS[:1])["MIT"].replace("<year> <copyright holders>", "2020 A. Person")
    rows = [(0, mit.upper().replace("LICENSE", "LICENCE")), (1, "Prose.\nreleased under the mit licence\nMore."),
            (2, None), (3, "MIT"), (4, mit + " But not for you.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.license, r.notices) for r in found] == [("MIT", []), (None, ["MIT"]), (None, []), (None, []), (None, [])]


def test_unrelated_short_texts_differ(spark):
    texts = [" ".join(f"{k}x{at}" for at in range(8 + k % 5)) for k in range(200)]
    rows = syncmers.compare_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.near_next for r in rows} == {0.0} and len({r.fingerprint for r in rows} - {""}) == len(texts)


def test_unrelated_long_texts_differ(spark):
    texts = [" ".join(f"{k}x{at}" for at in range(100_000)) for k in range(2)]
    rows = syncmers.compare_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.near_next for r in rows} == {0.0}


def test_long_repetitive_texts_are_scanned(spark):
    """Made-up texts of about 1 MB that repeat the words of notices."""
    words = {"the ": [], "mit license and ": ["MIT"], "mit license ": ["MIT"], "terms of ": [], "a ": []}
    texts = [f"licensed under {w * (1_000_000 // len(w))}" for w in words]
    texts += ["copyright (c)" + " 2001" * 200_000, "copyright " * 100_000, "this software is provided by " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = licenses.find_licenses(rows).orderBy("doc_id").collect()
    assert [r.notices for r in found] == [*words.values(), [], [], []]


def test_license_texts_at_any_width(spark):
    """Every known text with a made-up holder, as published, in narrow and wide lines, and on one line."""
    rows, expected = [], []
    for name, text in licenses.LICENSE_TEXTS:
        text = text.replace("<year>", "2020").replace("<copyright holders>", "A. Person").replace("<owner>", "A. Person")
        if name in ("0BSD", "Zlib"):
            text = f"Copyright (c) 2020 A. Person\n\n{text}"
        for width in (None, 30, 47, 80, 10**6):
            rows.append((len(rows), text if width is None else textwrap.fill(text, width, break_long_words=False, break_on_hyphens=False)))
            expected.append((name, width))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.license, width) for r, (_, width) in zip(found, expected, strict=True)] == expected
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0",
            "CC0-1.0", "CC-BY-SA-4.0"} <= {name for name, _ in expected}


def test_copyright_statement_ends_with_the_holder(spark):
    """Made-up texts on one line: what is not a known licence keeps its words."""
    texts = ["Copyright (c) 2020 " + "some words of a long text " * 9, "Copyright (c) 2020 " + "other words of a long text " * 9]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r.digest for r in found} | {hashlib.sha256(b"").hexdigest()}) == 3


def test_notices_in_other_wordings(spark):
    notices = {
        'Copyright 2020 A. Person\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not': ["Apache-2.0"],
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
        "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any "
        "later version.": ["GPL-3.0-or-later"],
        "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Text. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Photos: available under CC BY 4.0, see there": ["CC-BY-4.0"],
        "// SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "Licensed under either of the MIT license or the Apache License, Version 2.0, at your option": ["Apache-2.0", "MIT"],
        "It is not licensed under the MIT License.": [], "A course on licensing at MIT": [],
        "Released under the BSD 3-Clause License": ["BSD-3-Clause"],
    }
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert [r.notices for r in licenses.find_licenses(rows).orderBy("doc_id").collect()] == list(notices.values())


def test_url_rules_and_parts(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/x?q#f", "http://example.net/de", "http://net", "x://b.org/fr/",
            "http://badexample.com/de/", "http://example.com/de/?a=1", "http://a.b?x/y"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    found = [(r.host, r.path, r.rule) for r in rows.orderBy("page_id").collect()]
    assert found == [("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"),
                     ("example.net", "/de", "net/"), ("net", "", None), ("b.org", "/fr/", "org/fr/"),
                     ("badexample.com", "/de/", None), ("example.com", "/de/", "example.com/de/"), ("a.b", "", None)]
    verdicts = {r.rule: r.verdict for r in rows.where("rule is not null").collect()}
    assert verdicts == {"example.net/en/": "allow", "net/": "block", "org/fr/": "allow", "example.com/de/": "block"}


def test_every_suffix_has_its_own_odds(spark):
    """More made-up domains than any small table holds: even ones are blocked, and each has a URL without a rule."""
    rows = [(k, f"u{k}", f"d{k // 2}.com", *((None, None) if k % 2 else (f"r{k}", float(k % 4 == 0)))) for k in range(80_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, suffix string, rule string, label double")
    found = url_filter.with_suffix_odds(pages).select(
        F.when(F.col("label").isNotNull(), "own").when(F.col("page_id") % 4 == 1, "blocked").otherwise("allowed").alias("of"),
        "suffix_odds").distinct().collect()
    assert {tuple(r) for r in found} == {("own", 1.0), ("blocked", 2.0), ("allowed", 0.5)}


def test_urls_of_a_rule_left_out(spark):
    """Made-up hosts: blocked ones have long names with hyphens, whatever their domain."""
    urls = [f"http://{'buy-cheap-pills-now' if d % 2 else 'news'}{k}.d{d}.com/a" for d in range(6) for k in range(60)]
    rules = tuple(url_filter.Rule(f"d{d}.com", "/", d % 2 == 1) for d in range(4))
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert {(r.host.split(".")[1], r.verdict) for r in rows.where("rule is null").collect()} == {("d4", "allow"), ("d5", "block")}


def test_only_maximal_conversations_stay(spark, monkeypatch):
    """Snapshots of made-up chats: 1 is a prefix of 2, 3 repeats 2, 4 has another second turn."""
    turns = ["hi", "hello", "bye", None]
    rows = [(1, k, "user", turns[k]) for k in range(2)] + [(c, k, "user", turns[k]) for c in (2, 3) for k in range(4)]
    rows += [(4, 0, "user", "hi"), (4, 1, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (256, 3):
        monkeypatch.setattr(conversations, "BLOCK_TURNS", size)
        parts = conversations.render_conversations(table).orderBy("conv_id", "part").collect()
        text = {c: "".join(p.text for p in parts if p.conv_id == c) for c in {p.conv_id for p in parts}}
        assert set(text) == {2, 4}
        assert text[2].count("<|im_start|>") == 4 and text[4].endswith("user\n<im_end><|im_end|>\n")


def test_warc_derivatives_refer_to_their_response(spark):
    """A made-up response record, one of another type, and a null."""
    page = b'<html lang="EN"><title>A &amp; B</title><script>x</script><p>Hi <b>you</b><p>Bye<a href="/z">z</a></html>'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a\r\nContent-Length: {}\r\n\r\n"
    records = [(k, head.format(t, len(block)).encode() + block) for k, t in enumerate(["response", "request"])]
    table = spark.createDataFrame([*records, (2, None)], "page_id long, record binary")
    about, text = warc.derive_records(table).orderBy(F.desc("record_type")).collect()
    assert (about.page_id, about.refers_to, text.refers_to) == (0, "<urn:uuid:1>", "<urn:uuid:1>")
    headers, plain = warc.parse_record(bytes(text.record))
    assert plain.decode() == "Hi you\nByez" and headers["WARC-Block-Digest"] == warc.digest_of(plain)
    assert text.payload_digest == warc.digest_of(page) and b'"title": "A & B"' in about.record


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path, _ = tokenizer("word_bpe_49k.json")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert packing.pack_documents(none, path).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert syncmers.compare_edits(none).count() == licenses.find_licenses(none).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert conversations.render_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_next_document_across_gaps_in_ids(spark):
    ids = [-3, 5, 1030, 5000, 5001, 1 << 40]
    rows = syncmers.with_next(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string"), ["text"])
    assert {r.doc_id: r.next_text for r in rows.collect()} == {i: f"text {ids[k - 1]}" for k, i in enumerate(ids)}
