import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabml.operators.ranking import dense_ids, holdout_split, stratified_folds
from tabml.sources.versioned import merge_add, merge_replace, read_version


@settings(max_examples=5, deadline=None)
@given(n=st.integers(min_value=1, max_value=400), seed=st.integers(min_value=0, max_value=10 ** 6))
def test_holdout_has_exact_size_and_ignores_partitioning(spark, n, seed):
    df = spark.range(n).withColumnRenamed("id", "uid")
    a = holdout_split(df, ["uid"], seed)
    b = holdout_split(df.repartition(5).orderBy(F.rand(1)), ["uid"], seed)
    test_a = {r.uid for r in a.where("in_test").collect()}
    test_b = {r.uid for r in b.where("in_test").collect()}
    assert len(test_a) == math.ceil(0.25 * n)
    assert test_a == test_b
    assert a.count() == n


@settings(max_examples=6, deadline=None)
@given(n=st.integers(min_value=1, max_value=300), hot=st.integers(min_value=0, max_value=200),
       seed=st.integers(min_value=0, max_value=10 ** 6))
def test_holdout_with_a_hot_key_keeps_exact_size(spark, n, hot, seed):
    # distinct uids, NULL uids, and one uid repeated ``hot`` times
    rows = [(i, float(i)) for i in range(n)] + [(None, -1.0)] * 3 + [(7, 100.0 + j) for j in range(hot)]
    df = spark.createDataFrame(rows, "uid long, v double").repartition(4)
    out = holdout_split(df, ["uid"], seed).collect()
    assert len(out) == len(rows)
    assert sorted(r.v for r in out) == sorted(v for _, v in rows)
    assert sum(r.in_test for r in out) == math.ceil(0.25 * len(rows))
    flags = {}
    for r in out:
        flags.setdefault(r.uid, set()).add(r.in_test)
    assert sum(len(f) == 2 for f in flags.values()) <= 1


def test_holdout_splits_a_key_that_straddles_the_cut(spark):
    # one key holds every row, so it must be split to give exactly ceil(n / 4) test rows
    df = spark.createDataFrame([(7, float(j)) for j in range(1001)], "uid long, v double").repartition(6)
    out = holdout_split(df, ["uid"], 3).collect()
    assert len(out) == 1001 and len({r.v for r in out}) == 1001
    assert sum(r.in_test for r in out) == 251


def test_stratified_folds_balance_a_hot_class(spark):
    rows = [(i, 0 if i % 3 else 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, label int")
    counts = stratified_folds(df, ["id"], "label", 5, 11).groupBy("label", "fold").count().collect()
    by = {}
    for r in counts:
        by.setdefault(r.label, []).append(r["count"])
    assert all(len(v) == 5 and max(v) - min(v) <= 1 for v in by.values())


def test_stratified_folds_keep_rows_without_a_label(spark):
    rows = [(i, None if i % 4 == 0 else i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, label int").repartition(3)
    out = stratified_folds(df, ["id"], "label", 3, 5).collect()
    assert sorted(r.id for r in out) == list(range(400))
    by = {}
    for r in out:
        by.setdefault(r.label, []).append(r.fold)
    assert set(by) == {None, 0, 1}
    for folds in by.values():
        sizes = [folds.count(f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_stratified_folds_with_copies_of_a_key_stay_balanced(spark):
    # id 5 is repeated 300 times, with two labels
    rows = [(i, i % 2) for i in range(200)] + [(5, 1)] * 150 + [(5, 0)] * 150 + [(None, 0)] * 4
    df = spark.createDataFrame(rows, "id long, label int").repartition(5)
    out = stratified_folds(df, ["id"], "label", 3, 9).collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r.label, []).append(r.fold)
    for got in by.values():
        sizes = [got.count(f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
    copies = [r.fold for r in out if r.id == 5 and r.label == 1]
    assert len(copies) == 151 and max(copies.count(f) for f in range(3)) - min(copies.count(f) for f in range(3)) <= 1


def test_dense_ids_under_a_common_prefix(spark):
    df = spark.range(5000).select(F.format_string("prefix%05d", "id").alias("term")).repartition(7)
    assert all(r.term == f"prefix{r.id:05d}" for r in dense_ids(df, "term").collect())


def test_dense_ids_follow_code_points(spark):
    terms = ["b", "a", "ab", "été", "z", "今天", "_x", "Zz"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.id for r in dense_ids(df, "term").collect()}
    assert [t for t, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(terms)
    assert sorted(got.values()) == list(range(len(terms)))


def test_replace_merge_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    two = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    merge_replace(spark, path, one, ["k"])
    merge_replace(spark, path, two, ["k"])
    merge_replace(spark, path, two, ["k"])
    assert sorted(tuple(r) for r in read_version(spark, path, one.schema).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_add_merge_replays_a_batch_once(spark, tmp_path):
    path = str(tmp_path / "t")
    b0 = spark.createDataFrame([(1, 2), (2, 1)], "k long, n long")
    b1 = spark.createDataFrame([(2, 5), (3, 1)], "k long, n long")
    merge_add(spark, path, b0, ["k"], version=1)
    merge_add(spark, path, b1, ["k"], version=2)
    merge_add(spark, path, b1, ["k"], version=2)  # the same batch replayed after a failure
    assert sorted(tuple(r) for r in read_version(spark, path, b0.schema).collect()) == [(1, 2), (2, 6), (3, 1)]
