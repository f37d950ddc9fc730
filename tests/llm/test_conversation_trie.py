"""Counts of shared conversation beginnings against a trie built turn by turn; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from commentlens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, saved string"


def counted(conversations):
    """The nodes' figures, by brute force over lists of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                   for n, m in members.items()), key=str)


def frame(spark, conversations):
    rows = [(c, k, role, text, 1, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def same(found, conversations):
    assert sorted((tuple(r) for r in found.collect()), key=str) == counted(conversations)


@pytest.mark.parametrize("block,shard", [(trie.BLOCK_TURNS, trie.SHARD_TURNS), (3, 20)])
def test_counts_equal_brute_force(spark, monkeypatch, block, shard):
    """Also when long conversations span blocks and shards."""
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    rng = random.Random(5)
    chats = {c: [(rng.choice("ua"), rng.choice(["é", "hi", ""])) for _ in range(rng.choice([0, 1, 2, 4, 11]))] for c in range(60)}
    chats |= {100 + k: list(chats[7]) for k in range(9)}  # copies
    chats[200] = [("u", "again")] * 30
    same(trie.count_prefixes(*frame(spark, chats)), chats)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 2, "a", "x"), (1, None, None, "first"), (2, None, "", "first"), (2, 5, "a", "x"), (3, 1, "u", None),
            (3, 1, "u", None), (None, 0, "u", "lost")]
    found = trie.count_prefixes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    same(found, {1: [("", "first"), ("a", "x")], 2: [("", "first"), ("a", "x")], 3: [("u", ""), ("u", "")]})


def test_no_conversations(spark):
    assert trie.count_prefixes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, (5_000, 2)).astype(np.uint64)
    table = trie.SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5_000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
