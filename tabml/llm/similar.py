"""Similar documents: an exact join on the Jaccard similarity of their word n-grams.

The global order of n-grams (by hash) is cut into fragments, so every document's set falls
into vertical pieces. Similar sets differ in few n-grams. With more fragments than that, two
similar sets agree wholly in one fragment at least; only such pairs are compared. For those,
overlaps are counted in each part of the order separately and summed per pair.

Groups of similar documents can be very large, so pairs within them aren't all formed:

1. Each set is compared with its lead, the best connected of those that agree with it.
2. Links found so far make components. Only pairs from different components are still open,
   less those that their distances to the same lead rule out by the triangle inequality, and
   those whose parity sketches differ in more bits than similar sets differ in n-grams.
3. The open pairs are compared too, which makes the components exact.

Documents with equal sets are one node throughout. A node is known by a 64-bit code.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.blocks import (NO_ID, Block, bucket_count, each_block, mix, owners, pack_bytes,
                              range_hashes, text_blocks, unpack_bytes, window_hashes, words)
from tabml.llm.components import components
from tabml.session import keeps_only_result, materialize

BUCKET_BYTES = 16 << 20
_SETS = pa.schema([("node", pa.int64()), ("lead", pa.int64()), ("head", pa.bool_()), ("part", pa.int32()), ("size", pa.int32()),
                   ("grams", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("wide", pa.list_(pa.int64()))])
PARTS = 4  # parts of the global order in which overlaps are counted separately
SKETCH_LONGS = 16  # a power of two
MOST_BROADCAST = 1_000_000  # node codes, of eight bytes each


def _sets(block: Block, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of every document, in order, and the documents' bounds in them.
    A document with fewer words than an n-gram has its whole sequence as one."""
    _, _, codes, bounds = words(block, lower=True)
    doc = owners(bounds)
    start = np.flatnonzero(doc[:max(0, len(doc) - gram + 1)] == doc[gram - 1:]) if len(doc) >= gram else np.zeros(0, np.int64)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < gram))
    grams = np.concatenate([window_hashes(codes, gram)[start] if len(start) else np.zeros(0, np.uint64),
                            range_hashes(codes, bounds[short], bounds[short + 1])])
    owner = np.concatenate([doc[start], short])
    order = np.argsort(grams, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _nodes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One code per set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(3)))])
    code = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
    return np.where(np.diff(bounds) > 0, np.where(code == 0, 1, code), 0)


def parity_sketch(grams: np.ndarray, bits: int = SKETCH_LONGS * 64) -> np.ndarray:
    """Bits that tell whether an odd number of the set's n-grams fell on them. Where two sets'
    sketches differ, the sets differ too: never in fewer n-grams than bits. ``bits`` is a power of two."""
    place = mix(grams) & np.uint64(bits - 1)
    return np.packbits((np.bincount(place.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def wide_sketch(grams: np.ndarray) -> np.ndarray:
    """A parity sketch with a bit or more for each n-gram, so that it tells long sets apart too."""
    return parity_sketch(grams, max(SKETCH_LONGS * 64, 1 << (len(grams) - 1).bit_length()))


def sketch_distance(a: Column, b: Column) -> Column:
    """In how many bits two wide sketches differ. If one is twice as long, its halves are
    laid over each other, which gives the set's shorter sketch."""
    n = F.least(F.size(a), F.size(b))

    def bits(i: Column) -> Column:
        rest = F.coalesce(F.get(a, i + n), F.lit(0)).bitwiseXOR(F.coalesce(F.get(b, i + n), F.lit(0)))
        return F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i)).bitwiseXOR(rest))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + bits(i))


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of set sizes such that similar sets are in the same or in neighbouring ones.

    Returns the classes' lower bounds, their numbers of fragments, and how many of those may be
    empty. Two similar sets, the larger in class c, differ in fewer than ``fragments[c] -
    spare[c]`` n-grams."""
    lower = [1]
    while lower[-1] <= largest:
        lower.append(lower[-1] * 100 // percent + 1)
    lower.append(lower[-1] * 100 // percent + 1)
    differ = (100 - percent) * 2 * (np.array(lower[1:]) - 1) // (100 + percent)
    spare = 3 + differ // 6
    return np.array(lower[:-1]), np.where(differ > 0, differ + 1 + spare, 0), spare


def fragment_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sets' fragments, and the set each belongs to. Similar, unequal sets share a key."""
    sizes = np.diff(bounds)
    lower, fragments, spare = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(lower, sizes, "right") - 1
    owner = owners(bounds)
    keys, holders = [], []
    for step in (0, 1):
        scheme = np.maximum(own, 0) + step
        cuts = fragments[scheme]
        part = ((grams >> np.uint64(32)) * cuts[owner].astype(np.uint64)) >> np.uint64(32)
        used = np.flatnonzero(cuts[owner] > 0)
        if not len(used):
            continue
        part, of = part[used], owner[used]
        new = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (of[1:] != of[:-1])]))
        content = np.add.reduceat(mix(grams[used]), new)
        tag = (scheme[of[new]].astype(np.uint64) << np.uint64(40)) + (part[new] << np.uint64(1))
        keys.append(mix(content + mix(tag)))
        holders.append(of[new])
        # Sets with many empty fragments may agree in those alone. Two such sets must still share
        # one of their first n-grams in the global order.
        empty = cuts - np.bincount(of[new], minlength=len(sizes))
        rare = np.flatnonzero((cuts > 0) & (empty > spare[scheme]))
        for i in rare:
            first = grams[bounds[i]:bounds[i] + sizes[i] - -(-percent * sizes[i] // 100) + 1]
            keys.append(mix(first + mix(np.array([(int(scheme[i]) << 40) + 1], np.uint64))))
            holders.append(np.full(len(first), i))
    return (np.concatenate(keys), np.concatenate(holders)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _sharing_sets(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's keys in; out come the groups of different sets that share a key. A group is
    named by its sets, so that keys shared by the same sets give the same rows."""
    keys = np.concatenate([unpack_bytes(x, np.uint32) for x in rows["keys"]])
    nodes = np.concatenate([unpack_bytes(x, np.int64) for x in rows["nodes"]])
    again = np.zeros(len(keys), bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again[order[1:]] |= same
    again[order[:-1]] |= same
    keys, nodes = keys[again], nodes[again]
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[new], nodes[new]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate([begin, [len(keys)]]))
    names = np.add.reduceat(mix(nodes.view(np.uint64)), begin) if len(begin) else np.zeros(0, np.uint64)
    shared = np.repeat(count > 1, count)
    return pd.DataFrame({"key": np.repeat(names.view(np.int64), count)[shared], "node": nodes[shared]}).drop_duplicates()


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sum the overlaps of the parts. ``pairs`` holds the parts of the sets ``b``, each with the
    node ``a`` that it is compared with."""
    other = sets.select(F.col("node").alias("a"), "part", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    return (pairs.select("a", F.col("node").alias("b"), "part", F.col("size").alias("size_b"), "grams")
            .join(other, ["a", "part"]).groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(F.size(F.array_intersect("grams", "grams_a"))).alias("overlap")))


def _only(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sets of some nodes. Sets are large, so they stay where they are if the nodes fit
    every task's memory; more nodes meet them by a shuffle."""
    nodes = nodes.distinct()
    return sets.join(F.broadcast(nodes) if nodes.count() <= MOST_BROADCAST else nodes, "node", "left_semi")


@keeps_only_result
def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = 4,
                      percent: int = 85, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, with A-Z lower-cased; a document's set holds its
    distinct runs of ``gram`` words, or its whole sequence if shorter. Returns one row per
    document: ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``, the smallest id
    reachable by links. A document without words or text is linked with nothing. A row without an
    id counts as the last, and reports a missing component only if no linked row has an id.
    Other columns are ignored. An empty table gives an empty result. ``percent`` is 50 to 99.
    """
    blocks = text_blocks(docs, id_col, text_col)
    buckets = bucket_count(blocks, bucket_bytes)

    def describe(batches):
        for _, block in each_block(batches):
            grams, bounds = _sets(block, gram)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.ids, "n_shingles": np.diff(bounds), "node": _nodes(grams, bounds),
                "block": np.full(len(block.ids), block.block), "place": np.arange(len(block.ids))})

    def send(batches):
        for _, block in each_block(batches):
            grams, bounds = _sets(block, gram)
            nodes = _nodes(grams, bounds)
            # Equal sets send their keys once.
            first = np.zeros(len(nodes), bool)
            first[np.unique(nodes, return_index=True)[1]] = True
            grams = grams[first[owners(bounds)]]
            sizes = np.where(first, np.diff(bounds), 0)
            keys, holders = fragment_keys(grams, np.concatenate([[0], np.cumsum(sizes)]), percent)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            prints, held = keys[order].astype(np.uint32), nodes[holders[order]]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(full, pa.int32()),
                "keys": pa.array([pack_bytes(prints[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()),
                "nodes": pa.array([pack_bytes(held[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())})

    members = materialize(blocks.mapInArrow(
        describe, "doc_id long, n_shingles long, node long, block long, place long"), "members")
    shared = materialize(blocks.mapInArrow(send, "bucket int, keys binary, nodes binary")
                         .groupBy("bucket").applyInPandas(_sharing_sets, "key long, node long").distinct(), "shared")

    def take(batches):
        for row, block in each_block(batches):
            grams, bounds = _sets(block, gram)
            rows = []
            for want in row["wanted"]:
                own = grams[bounds[want["place"]]:bounds[want["place"] + 1]]
                cuts = np.searchsorted(own >> np.uint64(32), np.arange(PARTS + 1, dtype=np.uint64) * np.uint64((1 << 32) // PARTS))
                rows += [{"node": want["node"], "lead": want["lead"], "head": want["head"], "part": p, "size": len(own),
                          "grams": own[cuts[p]:cuts[p + 1]].view(np.int64), "sketch": None if p else parity_sketch(own),
                          "wide": None if p else wide_sketch(own)}
                         for p in range(PARTS)]
            yield pa.RecordBatch.from_pylist(rows, schema=_SETS)

    # Copies with small changes are all near the text they were made from, which agrees with more
    # of them than they do with each other. So each set follows the best connected of its groups.
    connected = (shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key")
                 .groupBy("node").agg(F.struct(F.sum("n").alias("n"), "node").alias("rank")))
    ranked = shared.join(connected, "node")
    leads = materialize(ranked.join(ranked.groupBy("key").agg(F.max("rank").alias("first")), "key")
                        .groupBy("node").agg(F.max("first")["node"].alias("lead")), "leads")
    heads = leads.where("lead <> node").select(F.col("lead").alias("node"), F.lit(True).alias("head")).distinct()
    wanted = (members.join(leads.join(heads, "node", "left"), "node").groupBy("node", "lead", "head")
              .agg(F.min(F.struct("block", "place")).alias("at")))
    at_block = (wanted.select(F.col("at.block").alias("block"), F.struct(F.col("at.place").alias("place"), "node", "lead", "head").alias("w"))
                .groupBy("block").agg(F.collect_list("w").alias("wanted")))
    sets = materialize(blocks.join(at_block, "block").mapInArrow(
        take, "node long, lead long, head boolean, part int, size int, grams array<long>, sketch array<long>, wide array<long>"), "sets")

    # 1. Each set against its lead.
    near = materialize(_overlaps(sets.where("lead <> node").withColumnRenamed("lead", "a"), sets.where("head")), "compared")
    links = f"100 * overlap >= {percent} * (size_a + size_b - overlap)"
    roots = components(near.where(links).select("a", "b"))

    # 2. Pairs from different components of a group.
    share = F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap"))
    known = (sets.where("part = 0").select("node", "lead", "size", "sketch")
             .join(near.select(F.col("b").alias("node"), share.alias("share")), "node", "left").join(roots, "node", "left")
             .select("node", "size", "lead", "sketch", F.coalesce("share", F.lit(1.0)).alias("share"), F.coalesce("root", "node").alias("root")))
    open_keys = shared.join(known, "node")
    several = open_keys.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("key")
    open_keys = materialize(open_keys.join(several, "key"), "open")
    x, y = open_keys.alias("x"), open_keys.alias("y")
    apart = F.abs(F.col("x.share") - F.col("y.share")) > (100 - percent) / 100 + 1e-9
    differ = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_LONGS))
    pairs = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
                    & (F.col("x.root") != F.col("y.root")) & ~((F.col("x.lead") == F.col("y.lead")) & apart)
                    & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
                    & ((100 + percent) * differ <= (100 - percent) * (F.col("x.size") + F.col("y.size"))))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
             .join(near.select("a", "b"), ["a", "b"], "left_anti"))

    # Long sets fill the short sketches; their wide ones still tell them apart.
    for side in ("a", "b"):
        pairs = pairs.join(sets.where("part = 0").select(
            F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("wide").alias(f"wide_{side}")), side)
    pairs = pairs.where((100 + percent) * sketch_distance(F.col("wide_a"), F.col("wide_b"))
                        <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")

    # 3. What those add.
    pairs = materialize(pairs, "pairs")
    followers = _only(sets, pairs.select(F.col("b").alias("node"))).drop("lead", "head", "sketch", "wide")
    more = materialize(_overlaps(followers.join(pairs.withColumnRenamed("b", "node"), "node"),
                                 _only(sets, pairs.select(F.col("a").alias("node"))))
                       .where(links).select("a", "b"), "links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    labelled = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    known = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.join(least, "root", "left").select(
        F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "n_shingles",
        F.nullif(known, F.lit(int(NO_ID))).alias("component_id"))
