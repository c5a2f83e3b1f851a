"""Nested forests: one fitted forest that holds many smaller and shallower ones.

Trees of a random forest are grown independently, and greedily from the root. So the first n
trees of a large forest are a forest of n trees, and a tree cut at depth d is a tree grown to
depth d: its inner nodes keep the class counts that they would have had as leaves. A grid of
sizes and depths therefore needs a single fit, at the largest of both.

Splits only look at binned values, so rows of equal bins are counted once, in one grouped pass, and
trees grow from these counts. A bootstrap sample of the rows is a multinomial draw of the counts. The
tasks share the trees out. The time to grow a forest thus depends on how varied the rows are, not on
how many there are. Where too many differ for one task, MLlib grows the forest from the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CELLS = 1 << 20   # rows times trees that a task looks at together
_BINS = 32         # per feature, as in MLlib
_COUNTS = 1 << 17  # different binned rows times features from which a task grows trees


class ForestNodes(NamedTuple):
    """All nodes of a two-class forest, tree by tree. ``roots`` has each tree's first node;
    a leaf is its own child. ``share`` is the positives' share of the rows that reach a node."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray


def forest_nodes(spark: SparkSession, model, path: str) -> ForestNodes:
    """Nodes of a fitted MLlib forest on numeric features, read from the model saved at ``path``.
    They are as large as the model, which the driver holds anyway."""
    model.write().save(path)
    node = F.col("nodeData")
    table = spark.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"), node["split"]["numCategories"].alias("categories"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        (node["impurityStats"][1] / (node["impurityStats"][0] + node["impurityStats"][1])).alias("share")).toPandas()
    table = table.sort_values(["treeID", "id"], ignore_index=True)  # ids count from 0 in each tree
    if (table["categories"] >= 0).any():
        raise ValueError("the forest splits by categories; only numeric features can be read")
    own, tree = np.arange(len(table)), table["treeID"].to_numpy()
    roots = np.searchsorted(tree, np.unique(tree))
    first = own - table["id"].to_numpy()
    leaf = table["left"].to_numpy() < 0
    return ForestNodes(roots, np.where(leaf, 0, table["feature"]).astype(np.int32), table["threshold"].fillna(0.0).to_numpy(),
                       np.where(leaf, own, first + table["left"]), np.where(leaf, own, first + table["right"]),
                       table["share"].to_numpy())


def _thresholds(rows: DataFrame) -> list[list[float]]:
    """Where to cut each feature: between all its values if they are few, else between quantiles."""
    steps = [i / _BINS for i in range(1, _BINS + 1)]
    long = rows.select(F.posexplode("features").alias("feature", "x"))
    quantiles = long.groupBy("feature").agg(F.percentile_approx("x", steps, 10_000).alias("usual"))
    values = long.distinct().groupBy("feature").agg(F.count("*").alias("n"), F.percentile_approx("x", steps, 10_000).alias("all"))
    found = (quantiles.join(values, "feature").orderBy("feature")
             .select(F.when(F.col("n") <= _BINS, F.col("all")).otherwise(F.col("usual")).alias("x")).collect())
    ends = [np.unique(r["x"]) for r in found]
    return [((x[:-1] + x[1:]) / 2).tolist() for x in ends]


def _bin(x: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` are below ``x``."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < x))


def _grow(bins: np.ndarray, counts: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """One tree on a bootstrap sample of ``counts`` (negatives and positives of every binned row), level
    by level. Returns feature, last bin to the left, left and right child (itself at leaves) and share per node."""
    drawn = rng.multinomial(counts.sum(), counts.ravel() / counts.sum()).reshape(counts.shape).astype(float)
    bins, drawn = bins[drawn.any(1)], drawn[drawn.any(1)]
    width, tried = bins.shape[1], int(np.ceil(np.sqrt(bins.shape[1])))
    at, size, first, levels = np.zeros(len(bins), int), 1, 0, []
    for level in range(depth + 1):
        total = np.stack([np.bincount(at, drawn[:, c], size) for c in (0, 1)])
        own = first + np.arange(size)
        feature, cut, left, right = np.zeros(size, int), np.zeros(size, int), own.copy(), own.copy()
        levels.append((feature, cut, left, right, total[1] / total.sum(0)))
        mixed = np.flatnonzero(total.all(0))
        if level == depth or not len(mixed):
            break
        inside = total.all(0)[at]
        bins, drawn, at = bins[inside], drawn[inside], at[inside]
        place = ((np.searchsorted(mixed, at)[:, None] * width + np.arange(width)) * _BINS + bins).ravel()
        low = np.stack([np.bincount(place, np.repeat(drawn[:, c], width), len(mixed) * width * _BINS)
                        .reshape(-1, width, _BINS).cumsum(2) for c in (0, 1)])
        whole = total[:, mixed, None, None]
        high, n = whole - low, low.sum(0)
        rest = whole.sum(0) - n
        purity = (low ** 2).sum(0) / np.maximum(n, 1) + (high ** 2).sum(0) / np.maximum(rest, 1)
        gain = np.where((n > 0) & (rest > 0), purity - (whole ** 2).sum(0) / whole.sum(0), 0)
        skipped = rng.random((len(mixed), width)).argsort(1)[:, tried:]
        gain[np.arange(len(mixed))[:, None], skipped] = 0
        best = gain.reshape(len(mixed), -1)
        choice = best.argmax(1)
        good = best[np.arange(len(mixed)), choice] > 1e-9 * whole.sum(0).ravel()  # less is rounding
        split, choice = mixed[good], choice[good]
        if not len(split):
            break
        feature[split], cut[split] = choice // _BINS, choice % _BINS
        first += size
        left[split] = first + 2 * np.arange(len(split))
        right[split] = left[split] + 1
        moves = left[at] != own[at]
        bins, drawn, at = bins[moves], drawn[moves], at[moves]
        at = np.where(bins[np.arange(len(at)), feature[at]] <= cut[at], left[at], right[at]) - first
        size = 2 * len(split)
    return tuple(np.concatenate(x) for x in zip(*levels))


def fit_forest(rows: DataFrame, trees: int, depth: int, seed: int) -> ForestNodes | None:
    """A random forest on vector ``features`` and 0/1 ``label``: every tree on a bootstrap sample, with the square
    root of the number of features tried per split. None if the rows differ too much to grow trees from counts."""
    from pyspark.ml.functions import vector_to_array

    spark = rows.sparkSession
    rows = rows.select(vector_to_array("features").alias("features"), "label")
    cuts = _thresholds(rows)
    most = _COUNTS // max(len(cuts), 1)
    bins = [_bin(F.col("features")[i], c) for i, c in enumerate(cuts)]
    found = (rows.groupBy(F.array(*bins).alias("bins")).agg(F.count_if(F.col("label") != 1), F.count_if(F.col("label") == 1))
             .limit(most + 1).collect())
    if len(found) > most:
        return None
    if not found:
        raise ValueError("a forest needs rows to learn from")
    found.sort()
    shared = spark.sparkContext.broadcast((np.array([r[0] for r in found]), np.array([r[1:] for r in found])))

    def grow(batches):
        for batch in batches:
            for tree in batch.column(0).to_pylist():
                parts = _grow(*shared.value, depth, np.random.default_rng([seed, tree]))
                yield pa.RecordBatch.from_pydict({"tree": [tree], **{k: pa.array([x]) for k, x in zip(names, parts)}})

    names = ["feature", "cut", "left", "right", "share"]
    grown = (spark.range(0, trees, numPartitions=min(trees, 4 * spark.sparkContext.defaultParallelism))
             .mapInArrow(grow, "tree long, feature array<long>, cut array<long>, left array<long>, right array<long>, share array<double>")
             .toArrow().sort_by("tree"))
    sizes = np.diff(grown["share"].combine_chunks().offsets.to_numpy())
    roots = np.cumsum(sizes) - sizes
    feature, cut, left, right, share = (grown[k].combine_chunks().flatten().to_numpy() for k in names)
    table = np.array([c + [np.inf] * (_BINS - len(c)) for c in cuts])
    begin = np.repeat(roots, sizes)
    return ForestNodes(roots, feature.astype(np.int32), table[feature, cut], begin + left, begin + right, share)


def nested_probabilities(nodes: ForestNodes, features: np.ndarray, trees: Sequence[int],
                         depths: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For every number of trees and depth: the probability of the positive class of each row."""
    at = np.tile(nodes.roots, (len(features), 1))
    row = np.arange(len(features))[:, None]
    for depth in range(max(depths) + 1):
        if depth in depths:
            sums = np.cumsum(nodes.share[at], axis=1)
            for n in trees:
                # Rounded, as sums of shares may miss a tie by their last bits.
                yield n, depth, np.round(sums[:, n - 1] / n, 12)
        at = np.where(features[row, nodes.feature[at]] <= nodes.threshold[at], nodes.left[at], nodes.right[at])


def nested_hits(nodes: ForestNodes, test: DataFrame, trees: Sequence[int], depths: Sequence[int]) -> DataFrame:
    """How well every nested forest predicts ``test`` (vector ``features``, 0/1 ``label``).
    Returns ``trees``, ``depth``, ``hits`` and ``n``, the number of rows. Equal rows are looked at once."""
    from pyspark.ml.functions import vector_to_array

    context = test.sparkSession.sparkContext
    shared = context.broadcast(nodes)
    most = max(1, _CELLS // len(nodes.roots))

    def score(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, most):
                some = batch.slice(begin, most).to_pandas()
                copies = some["copies"].to_numpy()
                found = [(n, d, int(copies[(p > 0.5) == (some["label"] == 1)].sum()), int(copies.sum())) for n, d, p in
                         nested_probabilities(shared.value, np.stack(some["features"]), trees, depths)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["trees", "depth", "hits", "n"])

    return (test.groupBy(vector_to_array("features").alias("features"), "label").agg(F.count("*").alias("copies"))
            .repartition(context.defaultParallelism).mapInArrow(score, "trees long, depth long, hits long, n long")
            .groupBy(F.col("trees").cast("int"), F.col("depth").cast("int")).agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")))


def forest_probabilities(nodes: ForestNodes, test: DataFrame, depth: int) -> DataFrame:
    """``test`` with the forest's ``probability`` of the positive class. Equal vectors ``features`` are looked at once."""
    from pyspark.ml.functions import vector_to_array

    context = test.sparkSession.sparkContext
    shared, count = context.broadcast(nodes), len(nodes.roots)
    most = max(1, _CELLS // count)

    def score(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, most):
                some = batch.slice(begin, most)
                x = np.stack(some.column(0).to_pandas())
                [(_, _, p)] = nested_probabilities(shared.value, x, [count], [depth])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(p)], names=["_x", "probability"])

    rows = test.withColumn("_x", vector_to_array("features"))
    scored = (rows.select("_x").distinct().repartition(context.defaultParallelism)
              .mapInArrow(score, "_x array<double>, probability double"))
    return rows.join(scored, "_x").drop("_x")
