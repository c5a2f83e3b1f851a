from pathlib import Path

import pytest

from tabml.sources.versioned import merge_add, merge_replace, read_version

SCHEMA = "k long, n long"


def _rows(spark, path, **at):
    return sorted((tuple(r) for r in read_version(spark, path, SCHEMA, **at).collect()), key=str)


@pytest.mark.parametrize("merge,value", [(merge_replace, 7), (merge_add, 12)])
def test_merging_one_key_leaves_other_buckets_alone(spark, tmp_path, merge, value):
    path = str(tmp_path / "t")
    merge(spark, path, spark.range(200).selectExpr("id as k", "5L as n"), ["k"], buckets=8)
    before = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    used = set(read_version(spark, path, SCHEMA).inputFiles())
    merge(spark, path, spark.createDataFrame([(3, 7)], SCHEMA), ["k"])
    assert before.items() <= {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}.items()
    now = set(read_version(spark, path, SCHEMA).inputFiles())
    assert len(used) == len(now) == 8 and len(used & now) == 7
    assert _rows(spark, path) == sorted(((k, value if k == 3 else 5) for k in range(200)), key=str)
    assert _rows(spark, path, at_most=1) == sorted(((k, 5) for k in range(200)), key=str)


def test_a_merge_without_its_commit_is_not_seen(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_add(spark, path, spark.createDataFrame([(1, 1), (2, 2)], SCHEMA), ["k"], version=1)
    merge_add(spark, path, spark.createDataFrame([(1, 10)], SCHEMA), ["k"], version=2)
    next(Path(path).glob("versions/v0000000002-*/_SUCCESS")).unlink()  # as if the job had died before it
    assert _rows(spark, path) == [(1, 1), (2, 2)]
    merge_add(spark, path, spark.createDataFrame([(1, 10)], SCHEMA), ["k"], version=2)
    assert _rows(spark, path) == [(1, 11), (2, 2)]


def test_missing_keys_and_empty_updates(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, 1), (4, None)], SCHEMA)
    for merge, want in ((merge_add, [(4, 0), (None, 2)]), (merge_replace, [(4, None), (None, 1)])):
        path = str(tmp_path / merge.__name__)
        assert merge(spark, path, none, ["k"]) == 1 and _rows(spark, path) == []
        merge(spark, path, odd, ["k"])
        merge(spark, path, odd, ["k"])
        assert merge(spark, path, none, ["k"]) == 4 and _rows(spark, path) == want
