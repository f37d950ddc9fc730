"""Which beginnings conversations share, as a trie of turns.

A node is a distinct sequence of first turns, named by a hash of them.  Spark
counts the conversations through each node.  For figures over whole subtrees,
conversations are dealt to shards; each shard enumerates its distinct hashes,
gives each its own slot by a minimal perfect hash, scatters the nodes' own
figures into flat arrays and adds them up through the parents' slots, deepest
nodes first.  The shards' sums of one node are then added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.conversations import with_prefix_hashes
from commentlens.llm.storage import stored

#: Turns of a conversation that one shard handles; longer ones span several.
BLOCK_TURNS = 1_024
#: Turns in a shard, about.
SHARD_TURNS = 200_000


class SlotTable:
    """A minimal perfect hash: each of n distinct keys has its own slot from 0 to n - 1.

    Keys (pairs of 64-bit numbers) are hashed into a table about twice their
    number; those alone in their place get the next slots, and the others try
    again in a table of their own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.levels = np.empty_like(keys), []
        n_placed = 0
        while len(keys):
            place = self._place(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            self.levels.append((2 * len(keys), np.where(alone, alone.cumsum() - 1 + n_placed, -1)))
            placed = alone[place]
            self.keys[self.levels[-1][1][place[placed]]] = keys[placed]
            keys, n_placed = keys[~placed], n_placed + int(placed.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of keys, each checked against the key stored there; -1 for unknown ones."""
        found = np.full(len(keys), -1)
        for level, (size, slots) in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            slot = slots[self._place(keys[left], level, size)]
            right = (slot >= 0) & (self.keys[slot] == keys[left]).all(axis=1)
            found[left[right]] = slot[right]
        return found


def subtree_sums(keys: np.ndarray, conv: np.ndarray, depth: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, the sums of ``figures`` over the rows at and below its node.

    Rows are turns; the turn above a row is that of the same ``conv`` whose
    depth is one less, if it is there.  Returns the number of a row with each
    key, and its sums.
    """
    order = np.lexsort((depth, conv))
    keys, conv, depth, figures = keys[order], conv[order], depth[order], figures[order]
    slots = SlotTable(np.unique(keys, axis=0))
    slot = slots.find(keys)
    n = len(slots.keys)
    row, parent, sums = np.zeros(n, np.int64), np.full(n, -1), np.zeros((n, figures.shape[1]), np.int64)
    row[slot] = np.arange(len(keys))
    follows = np.flatnonzero((conv[1:] == conv[:-1]) & (depth[1:] == depth[:-1] + 1)) + 1
    parent[slot[follows]] = slot[follows - 1]
    np.add.at(sums, slot, figures)
    by_depth = np.argsort(-depth[row], kind="stable")
    for nodes in np.split(by_depth, np.flatnonzero(np.diff(depth[row][by_depth])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        np.add.at(sums, parent[nodes], sums[nodes])
    return order[row], sums


def _sum_shard(table: pa.Table) -> pa.Table:
    keys = np.stack([table[c].to_numpy().view(np.uint64) for c in ("x", "y")], axis=1)
    figures = np.stack([table[c].to_numpy() for c in ("leaves", "saved")], axis=1)
    _, conv = np.unique(table["conv"].to_numpy(zero_copy_only=False), return_inverse=True)
    rows, sums = subtree_sums(keys, conv, table["depth"].to_numpy(), figures)
    nodes = table.select(["depth", "x", "y"]).take(pa.array(rows))
    return nodes.append_column("leaves", pa.array(sums[:, 0])).append_column("saved", pa.array(sums[:, 1]))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, read in order; no node's ids are held together."""
    def told(nodes: list[tuple]) -> pa.RecordBatch:
        columns = zip(*nodes, strict=True) if nodes else [[]] * 4
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=["depth", "x", "y", "ends_sha256"])

    last, digest = None, None
    for batch in batches:
        done = []
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        for node, own in groupby(rows, key=lambda r: r[:3]):
            ids = ",".join(str(r[3]) for r in own)
            if node == last:
                digest.update(f",{ids}".encode())
                continue
            if last:
                done.append((*last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(ids.encode())
        yield told(done)
    if last:
        yield told([(*last, digest.hexdigest())])


def count_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, and what its subtree of continuations holds.

    ``turns`` has conv_id, turn, role and text: turns are ordered by number
    (null first), then role and text; null roles and texts are empty, rows
    without conv_id are left out, repeated rows are turns of their own, and
    other columns are ignored.  ``conversations`` (conv_id) adds conversations
    without turns.

    Returns a row per node, from the root without turns (depth 0) on: conv_id,
    the smallest conversation through it; depth; parent_conv_id; n_convs;
    n_children; n_leaves, the childless nodes in its subtree; saved_tokens,
    the bytes of text that the subtree need not store or compute again; and
    ends_sha256 of the comma-joined ids of the conversations that end there.
    Without any conversation there is no node.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id").where("conv_id is not null"))).distinct()
    node = ["depth", "x", "y"]
    zero = F.lit(0).cast("long")
    steps = stored(
        with_prefix_hashes(turns).select(
            "conv_id", F.col("prefix.position").cast("long").alias("depth"), "prefix.x", "prefix.y",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
        .union(ids.select("conv_id", *(zero.alias(c) for c in (*node, "size")))), "conversation-steps")

    nodes = steps.groupBy(node).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                    F.max("size").alias("size"))
    above = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.struct(*node).alias("parent"))
    nodes = stored(nodes.join(above, ["conv_id", "depth"], "left"), "conversation-nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).select("parent.*", "n_children")
    nodes = stored(nodes.join(children, node, "left").fillna(0, ["n_children"]), "conversation-nodes")

    # What each node adds, at the step of its smallest conversation; later blocks add at the last step before them.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    block = F.floor(F.col("depth") / BLOCK_TURNS)
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    firsts = steps.where((F.col("depth") > 0) & (F.col("depth") % BLOCK_TURNS == 0)).select("conv_id", "depth", zero, zero)
    later = (own.where(F.col("depth") >= BLOCK_TURNS).union(firsts).groupBy("conv_id", block.alias("block"))
             .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
             .select("conv_id", (F.col("block") * BLOCK_TURNS - 1).alias("depth"),
                     F.sum("leaves").over(from_here).alias("leaves"), F.sum("saved").over(from_here).alias("saved")))
    figures = own.union(later).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    shards = steps.count() // SHARD_TURNS + 1
    telling = steps.join(own.select("conv_id").distinct(), "conv_id", "left_semi")
    dealt = (telling.join(figures, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
             .select(F.col("conv_id").alias("conv"), *node, "leaves", "saved",
                     F.struct(block.alias("block"), F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("part")).alias("shard")))
    sums = (dealt.groupBy("shard").applyInArrow(_sum_shard, "depth long, x long, y long, leaves long, saved long")
            .groupBy(node).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    last = steps.groupBy("conv_id").agg(F.max(F.struct(*node)).alias("node")).select("node.*", "conv_id")
    ends = (last.repartition(*node).sortWithinPartitions(*node, "conv_id")
            .mapInArrow(_hash_ends, "depth long, x long, y long, ends_sha256 string"))

    parents = nodes.select(F.struct(*node).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, node).join(ends, node, "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
