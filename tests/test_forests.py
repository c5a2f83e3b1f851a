import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabml.operators import forests
from tabml.operators.forests import fit_forest, forest_nodes, forest_probabilities, nested_hits, nested_probabilities
from tabml.plans import passengers

TREES, DEPTHS = (2, 5, 9), (1, 3, 12)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows two features, with noise."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (400, 3)).astype(float)
    label = ((x[:, 0] > 4) ^ (x[:, 1] > 6) ^ (rng.random(400) < .05)).astype(int)
    df = spark.createDataFrame([(i, *map(float, v), int(y)) for i, (v, y) in enumerate(zip(x, label))],
                               "PassengerId long, a double, b double, c double, Survived int")
    return df.withColumn("features", array_to_vector(F.array("a", "b", "c"))).withColumn("label", F.col("Survived").cast("double"))


def share_of_cut_tree(tree, x, depth):
    """The positives' share where a row ends up in a tree of (node id: node) that is cut at ``depth``."""
    node = tree[0]
    while depth and node.leftChild >= 0:
        left = x[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        node, depth = tree[node.leftChild if left else node.rightChild], depth - 1
    return node.impurityStats[1] / sum(node.impurityStats)


def test_parts_of_a_forest_equal_separately_cut_trees(spark, rows, tmp_path):
    model = passengers._forest(max(TREES), max(DEPTHS), 5).fit(rows)
    nodes = forest_nodes(spark, model, f"{tmp_path}/model")
    trees = [{} for _ in range(max(TREES))]
    for r in spark.read.parquet(f"{tmp_path}/model/data").collect():
        trees[r.treeID][r.nodeData.id] = r.nodeData
    table = rows.select(vector_to_array("features").alias("x"), "label").collect()
    got = {(n, d): p for n, d, p in nested_probabilities(nodes, np.array([r.x for r in table]), TREES, DEPTHS)}
    hits = {(r.trees, r.depth): (r.hits, r.n) for r in nested_hits(nodes, rows.repartition(3), TREES, DEPTHS).collect()}
    assert set(got) == set(hits) == {(n, d) for n in TREES for d in DEPTHS}
    for (n, d), p in got.items():
        expected = [np.mean([share_of_cut_tree(t, r.x, d) for t in trees[:n]]) for r in table]
        assert np.allclose(p, expected, atol=1e-11)
        assert hits[n, d] == (sum((q > 0.5) == (r.label == 1) for q, r in zip(p, table)), len(table))
    whole = model.transform(rows).select(vector_to_array("probability")[1]).collect()
    assert np.allclose(got[max(TREES), max(DEPTHS)], [r[0] for r in whole])


def test_a_forest_from_counts_predicts_like_one_from_rows(spark, rows, tmp_path):
    x = np.array([r.x for r in rows.select(vector_to_array("features").alias("x")).collect()])
    by_rows = forest_nodes(spark, passengers._forest(60, 6, 5).fit(rows), f"{tmp_path}/model")
    by_counts = fit_forest(rows, 60, 6, 5)
    [(_, _, p)], [(_, _, q)] = (nested_probabilities(f, x, [60], [6]) for f in (by_rows, by_counts))
    assert ((p > 0.5) == (q > 0.5)).mean() > 0.95 and np.abs(p - q).mean() < 0.05
    again = fit_forest(rows.orderBy(F.desc("PassengerId")).repartition(5), 60, 6, 5)
    assert all(np.array_equal(a, b) for a, b in zip(by_counts, again))
    scored = {r.PassengerId: r.probability for r in forest_probabilities(by_counts, rows.union(rows), 6).collect()}
    assert scored == dict(enumerate(q))
    # The first trees, cut, are the smaller and shallower forest.
    [(_, _, part)], [(_, _, small)] = (nested_probabilities(f, x, [7], [3]) for f in (by_counts, fit_forest(rows, 7, 3, 5)))
    assert np.array_equal(part, small)


def test_rare_values_are_split_off_and_many_values_are_binned(spark):
    # Made-up rows: the first feature is 1 in 10 of 2,000 rows, which alone are positive; the second never repeats.
    df = spark.range(2000).select(array_to_vector(F.array((F.col("id") < 10).cast("double"), F.col("id") * 0.37 % 1)).alias("features"),
                                  (F.col("id") < 10).cast("double").alias("label"))
    nodes = fit_forest(df, 40, 4, 1)
    [(_, _, p)] = nested_probabilities(nodes, np.array([[1, .5], [0, .5]]), [40], [4])
    assert p[0] > 0.5 > 0.05 > p[1]
    assert len(np.unique(nodes.threshold[(nodes.feature == 1) & (nodes.left != np.arange(len(nodes.left)))])) < 32


def test_rows_too_varied_for_counts_take_the_forest_from_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(forests, "_COUNTS", 30)
    assert fit_forest(rows, 3, 2, 1) is None
    assert {r.n for r in nested_hits(passengers._fit(rows, 3, 2, 1), rows, [3], [2]).collect()} == {400}


def test_grid_covers_all_candidates_and_learns(spark, rows):
    got = passengers.grid_search(rows, 1, TREES, DEPTHS, folds=2).collect()
    assert {(r.trees, r.depth, r.fold) for r in got} == {(n, d, f) for n in TREES for d in DEPTHS for f in (0, 1)}
    accuracy = {(r.trees, r.depth): r.accuracy for r in got}
    assert accuracy[9, 12] > 0.75 > accuracy[2, 1]


def test_ranks_and_ties(spark):
    # Equal means, although their sums differ in the last bits.
    scores = {(5, 1): (0.1, 0.2, 0.3), (2, 3): (0.3, 0.2, 0.1), (2, 1): (0.0, 0.0, 0.3), (9, 1): (0.0, 0.1, 0.2)}
    per_fold = spark.createDataFrame([(*c, f, a) for c, own in scores.items() for f, a in enumerate(own)],
                                     "trees int, depth int, fold int, accuracy double")
    ranked = {(r.trees, r.depth): r for r in passengers.rank_candidates(per_fold).collect()}
    assert {c: r["rank"] for c, r in ranked.items()} == {(5, 1): 1, (2, 3): 1, (2, 1): 3, (9, 1): 3}
    assert ranked[2, 1].std_accuracy == pytest.approx(np.std([0, 0, .3]))
    assert passengers.best_candidate(per_fold) == (2, 3)
