import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabml.operators import blocks
from tabml.plans import baskets, embeddings, reference_sql
from tabml.session import materialize
from tests.oracle import assert_same

CASES = [
    (baskets.user_aisle_counts_job, "user_aisle_counts"),
    (baskets.user_aisle_crosstab, "user_aisle_crosstab"),
    (baskets.basket_ingest, "basket_ingest_counts"),
    (embeddings.segment_profile, "cluster_profile"),
    (embeddings.segment_projection, "cluster_projection"),
    (embeddings.segment_silhouette, "exact_silhouette"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, sql, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), reference_sql(sql), root)


def test_sampled_silhouette_equals_exact_on_small_tables(spark, sf001):
    exact = embeddings.segment_silhouette(spark, sf001).first()
    sampled = embeddings.segment_silhouette_sampled(spark, sf001).first()
    assert sampled["sampled_rows"] == exact["rows"]
    assert abs(sampled["silhouette"] - exact["silhouette"]) < 1e-9


def test_sampled_silhouette_draws_a_bounded_sample(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=3) + (i % 3) * 4], i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    exact = embeddings.silhouette(df, "vec_id", "label", "embedding").first()["silhouette"]
    got = embeddings.silhouette_sampled(df, "vec_id", "label", "embedding", sample=120).first()
    assert got["sampled_rows"] == 120
    assert abs(got["silhouette"] - exact) < 0.1


def _wide_counts(spark, root):
    cnt = baskets.user_aisle_counts_job(spark, root).toPandas()
    return cnt.pivot_table(index="user_id", columns="aisle", values="n", fill_value=0).sort_index(axis=1)


def test_embedding_matches_numpy_pca(spark, sf001):
    wide = _wide_counts(spark, sf001)
    x = wide.to_numpy(float)
    xc = x - x.mean(0)
    w, v = np.linalg.eigh(xc.T @ xc)
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    k = int(np.searchsorted(np.cumsum(w / w.sum()), 0.9, side="right") + 1)
    vk = v[:, :k]
    vk = vk * np.sign(vk[np.abs(vk).argmax(0), range(k)])
    got = {r.user_id: r.scores for r in baskets.user_aisle_embedding(spark, sf001).collect()}
    mine = np.array([got[u] for u in wide.index])
    assert mine.shape == (len(wide), k)
    assert np.abs(mine - xc @ vk).max() < 1e-6


def test_segments_follow_kmeans_laws(spark, sf001):
    out = baskets.customer_segments_all(spark, sf001)
    prof = {r.user_id: np.array(r.scores) for r in baskets.user_aisle_embedding(spark, sf001).collect()}
    rows = out.collect()
    labels = {r.user_id: r.cluster for r in rows}
    assert set(labels.values()) == {0, 1, 2, 3}
    means = np.array([np.mean([prof[u] for u, c in labels.items() if c == j], axis=0) for j in range(4)])
    assert [tuple(m) for m in means] == sorted(tuple(m) for m in means)
    for r in rows:
        d = np.linalg.norm(means - prof[r.user_id], axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
        assert abs(d[r.cluster] - r.dist) < 1e-6


def test_customer_segments_take_the_lowest_ids(spark, sf001):
    out = baskets.customer_segments(spark, sf001)
    ids = sorted(r.user_id for r in out.collect())
    every = sorted(r.user_id for r in baskets.user_aisle_embedding(spark, sf001).select("user_id").collect())
    assert ids == every[:500]


def test_crosstab_columns_keep_names_that_differ_in_case(spark, tmp_path):
    counts = spark.createDataFrame([(1, "Tea", 2), (1, "tea", 3), (2, "été & co", 1)], "user_id long, aisle string, n long")
    wide, names = baskets.wide_counts(counts)
    wide = materialize(wide, "crosstab-test")
    baskets.write_crosstab(wide, names, str(tmp_path / "wide"))
    table = pq.read_table(tmp_path / "wide").sort_by("user_id")
    assert table.column_names == ["user_id", "Tea", "tea", "été & co"]
    assert [list(r.values()) for r in table.to_pylist()] == [[1, 2, 3, 0], [2, 0, 0, 1]]


def test_every_pair_of_blocks_meets_once_in_the_exact_silhouette(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(c, 1, (100, 5)) for c in (0, 3, 1000)])
    x[50:60], x[70] = x[40], x[71] + 1e-9  # copies and near copies, far from the others' mean
    own = np.repeat([0, 1, 2], 100)
    own[:5] = 1
    df = spark.createDataFrame([(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(own, x))], "id long, c int, v array<double>")
    sums = blocks.cluster_distance_sums(df, df, "id", "id", "c", "v", block_rows=60)
    dist = np.sqrt(np.square(x[:, None] - x).sum(axis=2))
    got = {(r.id, r.ref_cluster): (r.dsum, r.n) for r in sums.collect()}
    assert len(got) == 900
    for (i, c), (total, n) in got.items():
        assert n == (own == c).sum() and total == pytest.approx(dist[i, own == c].sum(), rel=1e-9)
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" not in plan
