"""Exact groups of near-duplicate documents by a similarity join on word shingles.

Two documents are linked if the Jaccard similarity of their shingle sets is
3/4 or more; a group is everything that links connect.  The join finds all
links without comparing all pairs:

1.  One pass hashes every text and writes its PartEnum signatures.  Similar
    sets share at least a known number of signatures.
2.  Documents that share a rare signature are candidates.  Signatures of many
    documents are left aside: a document with enough other ones is sure to
    meet its partners there.
3.  The documents for which that is not certain (mostly members of large
    groups) meet by single shingles, the finest partition there is: of each
    set the rarest quarter, of which similar sets always share one.  They are
    compared with two representatives per shingle first, and only then with
    those that are still outside the representative's group.
4.  All candidates are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.components import connected_components
from commentlens.llm.shingles import shingle_sets, signatures
from commentlens.llm.storage import stored

#: A signature of more sets than this is common.
RARE_SETS = 4
#: Signatures that meet in one task, and the number of such groups up to which they are fewer.
GROUP_SIGNATURES, SMALL_GROUP_SIGNATURES, MANY_GROUPS = 4_000_000, 50_000, 2_000
#: Bits of the filter that picks the documents to verify (16 MB).
FILTER_BITS = 1 << 27
SLOT_BITS = 24

_FOUND = ("kind string, a long, b long, size int, digest binary, shared int, shared_next int")


def link_near_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents with their shingle sets' sizes and representatives, and the links between those.

    Returns (sets, links): sets has doc_id, size and node, the smallest doc_id
    of the documents with the same shingle set (null without words); links
    has a and b, of which all pairs are similar and which connect every two
    similar nodes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signs = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    signs //= 8  # about one signature for so many bytes
    groups = 1 + max(min(MANY_GROUPS, signs // SMALL_GROUP_SIGNATURES), signs // GROUP_SIGNATURES)
    found = stored(docs.mapInArrow(_sign(groups), "bucket int, source long, signs binary, docs binary")
                   .groupBy("bucket").applyInArrow(_meet, _FOUND), "signature-meetings")

    of_kind = lambda kind: found.where(F.col("kind") == kind)
    texts = of_kind("document").select(F.col("a").alias("doc_id"), F.col("b").alias("slot"), "size", "digest",
                                       "shared", "shared_next")
    nodes = texts.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    slots = stored(texts.where("slot >= 0").join(nodes, "digest")
                   .select("slot", "node", "size", "shared", "shared_next"), "signed-sets")

    common = (of_kind("common").select(F.col("a").alias("sign"), F.shiftright("b", 1).alias("slot"),
                                       F.col("b").bitwiseAND(1).cast("int").alias("next"))
              .join(slots.select("slot", "node"), "slot")
              .groupBy("node", "next").agg(F.count_distinct("sign").alias("met")))
    bands = stored(slots.withColumn("next", F.explode(F.array(F.lit(0), F.lit(1)))).select((2 * F.col("slot") + F.col("next")).alias("slot"), "node", "size", "next",
                                F.when(F.col("next") == 0, F.col("shared")).otherwise(F.col("shared_next")).alias("shared"))
                   .join(common, ["node", "next"], "left").fillna(0, ["met"]), "signed-bands")
    rare = _plausible(of_kind("pair"), bands)
    unsure = _telling_shingles(docs, bands.where("met > 0 and met >= shared").select("node").distinct())
    # One representative is the same for as many shingles as possible, the other differs from shingle to shingle.
    row = F.struct("node", "size", "left")
    heads = (unsure.where("early").groupBy("sign")
             .agg(F.array(F.min(row), F.min_by(row, F.xxhash64("node", "sign"))).alias("heads")))
    stars = _comparable(unsure.join(heads, "sign").select(row.alias("x"), F.explode("heads").alias("y")))
    links = stored(_verified(docs, rare.union(stars).distinct()), "links")

    placed = unsure.join(connected_components(links), "node", "left").select(
        "sign", "early", row.alias("set"), F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("sign").agg(F.min("component").alias("main"), F.max("component").alias("other"),
                                       F.max("early").alias("any_early"))
    placed = stored(placed.join(mixed.where("main < other and any_early").drop("other", "any_early"), "sign"),
                    "unjoined-shingles")
    if placed.isEmpty():
        return _sets(texts, nodes), links
    outside = placed.where("component > main").select("sign", "early", F.col("set").alias("x"), F.col("component").alias("apart"))
    inside = placed.select("sign", "early", F.col("set").alias("y"), "component")
    rest = [_comparable(one.drop("early").join(two.drop("early"), "sign").where("apart <> component"))
            for one, two in ((outside.where("early"), inside), (outside.where("not early"), inside.where("early")))]
    more = stored(_verified(docs, rest[0].union(rest[1]).distinct()), "links")
    return _sets(texts, nodes), links.union(more)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, n_shingles (size of the shingle set) and component_id,
    the smallest doc_id that links reach.  Null texts and texts without words
    have no shingles and are alone in their group; doc_id is an integer and
    other columns are ignored.
    """
    sets, links = link_near_duplicates(docs)
    grouped = sets.join(connected_components(links), "node", "left")
    return grouped.select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                          F.coalesce("component", "node", "doc_id").alias("component_id"))


def _sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    return texts.join(nodes, "digest", "left").select("doc_id", "size", "node")


def _sign(groups: int):
    """Signatures of a batch's distinct sets, by group; and the batch's documents.

    A signature is written as 40 of its bits and the slot of its set in the
    batch; the group holds further bits.  The last bit of a slot tells
    whether the signature is for the set's own size band or the next.
    """
    slot_mask = np.uint64((1 << SLOT_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            rows, signs, slots = [], [], {}
            source = (part << 16) + number
            ids = batch.column(0).to_pylist()
            for doc_id, hashes in zip(ids, shingle_sets(batch.column(1).to_pylist()), strict=True):
                digest = blake2b(hashes.tobytes(), digest_size=16).digest()
                slot, shared = -1, [0, 0]
                if len(hashes) and digest not in slots:
                    slot = slots[digest] = len(slots)
                    for k, (found, least) in enumerate(signatures(hashes)):
                        signs.append((found, np.full(len(found), 2 * slot + k, np.uint64)))
                        shared[k] = least
                rows.append((doc_id, -1 if slot < 0 else (source << SLOT_BITS - 1) + slot, len(hashes), digest, *shared))
            table = pa.Table.from_pylist([dict(zip(_DOCUMENT.names, r, strict=True)) for r in rows], _DOCUMENT)
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, _DOCUMENT) as writer:
                    writer.write_table(table)
                documents = out.getvalue().to_pybytes()
            buckets, parts = [source % groups], [b""]
            if signs:
                sign, slot = (np.concatenate(c) for c in zip(*signs, strict=True))
                bucket = ((sign & slot_mask) * np.uint64(groups)) >> np.uint64(SLOT_BITS)
                order = np.argsort(bucket.astype(np.uint16) if groups <= 1 << 16 else bucket, kind="stable")
                entries = ((sign & ~slot_mask) | slot)[order]
                present, first = np.unique(bucket[order], return_index=True)
                buckets += present.tolist()
                parts += [e.tobytes() for e in np.split(entries, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int32()), pa.array([source] * len(buckets), pa.int64()),
                 pa.array(parts, pa.binary()), pa.array([documents] + [None] * (len(buckets) - 1), pa.binary())],
                names=["bucket", "source", "signs", "docs"])

    return run


_DOCUMENT = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("size", pa.int32()), ("digest", pa.binary()),
                       ("shared", pa.int32()), ("shared_next", pa.int32())])
_MET = pa.schema([("kind", pa.string()), *_DOCUMENT])


def _meet(table: pa.Table) -> pa.Table:
    """Pairs of sets that share a rare signature, and members of common ones.

    Documents that travelled with the signatures pass through.
    """
    out = []
    for documents in table["docs"].drop_null().to_pylist():
        rows = pa.ipc.open_stream(documents).read_all()
        out.append(rows.add_column(0, "kind", pa.array(["document"] * len(rows), pa.string())))
    parts = [np.frombuffer(part, np.uint64) for part in table["signs"].to_pylist()]
    entries = np.concatenate(parts)
    source = np.repeat(table["source"].to_numpy(), [len(p) for p in parts])
    sign = entries >> np.uint64(SLOT_BITS)
    order = np.argsort(sign, kind="stable")
    sign = sign[order]
    first = np.flatnonzero(np.r_[True, sign[1:] != sign[:-1]]) if len(sign) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[first, len(sign)])
    member = np.repeat(sizes, sizes)
    keep = member > 1
    order, sign, member = order[keep], sign[keep].astype(np.int64), member[keep]
    slot = (source[order] << SLOT_BITS) + (entries[order] & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    rare = np.flatnonzero(member <= RARE_SETS)
    pairs = []
    for apart in range(1, RARE_SETS):
        a, b = rare[:-apart], rare[apart:]
        same = sign[a] == sign[b]
        pairs.append(np.stack([slot[a[same]], slot[b[same]]]))
    (one, two), times = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1, return_counts=True)
    out.append(_rows("pair", one, two, times))
    common = member > RARE_SETS
    bucket = table["bucket"][0].as_py() if len(table) else 0
    out.append(_rows("common", (bucket << 40) + sign[common], slot[common], sizes[:0]))
    return pa.concat_tables([t.select(_MET.names).cast(_MET) for t in out])


def _rows(kind: str, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> pa.Table:
    n = len(a)
    return pa.table({"kind": pa.array([kind] * n, pa.string()), "a": a, "b": b,
                     "size": pa.array(size, pa.int32()) if len(size) else pa.nulls(n, pa.int32()),
                     **{f.name: pa.nulls(n, f.type) for f in list(_DOCUMENT)[3:]}})


def _plausible(pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """Pairs of nodes that may share as many signatures as similar sets of their band must.

    They share ``rare`` rare ones, and no more common ones than either has.
    """
    one, two = (bands.select(F.col("slot").alias(c), *(F.col(n).alias(f"{n}_{c}") for n in ("node", "size", "shared", "met")))
                for c in "ab")
    return _similar_sizes(
        pairs.groupBy("a", "b").agg(F.sum("size").alias("rare")).join(one, "a").join(two, "b")
        .where("rare + least(met_a, met_b) >= greatest(shared_a, shared_b)")
        .select(F.least("node_a", "node_b").alias("a"), "size_a", F.greatest("node_a", "node_b").alias("b"), "size_b"))


def _similar_sizes(pairs: DataFrame) -> DataFrame:
    """Only pairs of different nodes whose sizes allow the similarity."""
    return pairs.where("a < b and 4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)").select("a", "b")


def _comparable(pairs: DataFrame) -> DataFrame:
    """Pairs of sets x and y that have enough shingles left, from a common one on, to be similar."""
    return (pairs.where("x.node <> y.node and 7 * least(x.left, y.left) >= 3 * (x.size + y.size)")
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))


def _telling_shingles(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rarest quarter of the shingles of each node, as far as other nodes have them.

    Similar sets share three quarters of the larger one, so whichever way all
    shingles are ordered, the first quarters (and one more) have one in common.
    ``left`` counts a node's shingles from this one on; those that no other
    node has come first and are left out.  Of two similar sets, the smaller has
    the first common shingle in its first seventh, which ``early`` tells.
    Pages that share most of a template, but not enough to be similar, have
    none of its shingles so early, so they need not be compared.
    """
    nodes = stored(nodes, "unsure-sets")
    rows = (_shingles(docs, nodes).join(nodes.withColumnRenamed("node", "doc_id"), "doc_id")
            .select(F.col("doc_id").alias("node"), F.size("shingles").alias("size"), F.explode("shingles").alias("sign")))
    counts = rows.groupBy("sign").agg(F.count("*").alias("sets")).where("sets > 1")
    by_node = Window.partitionBy("node")
    known = rows.join(counts, "sign").withColumn(
        "left", F.count("*").over(by_node) - F.row_number().over(by_node.orderBy("sets", "sign")) + 1)
    return stored(known.where("left >= size - floor(size / 4)")
                  .select("sign", "node", "size", "left", F.expr("7 * left >= 6 * size").alias("early")), "telling-shingles")


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ids are the only column of ``ids``, and of few others.

    A filter of fixed size picks the texts, so that they need not be shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (ids.toDF("doc_id").select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toArrow())
    wanted = np.zeros(FILTER_BITS // 32, np.uint32)
    wanted[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1))
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return stored(docs.select("doc_id", "text", bit.alias("bit"))
                  .mapInArrow(shingle, "doc_id long, shingles array<long>"), "shingle-sets")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar."""
    pairs = stored(pairs, "candidates")
    sets = _shingles(docs, pairs.select("a").union(pairs.select("b")).distinct())
    one, two = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return pairs.join(two, "b").join(one, "a").where(100 * both >= 75 * either).select("a", "b")
