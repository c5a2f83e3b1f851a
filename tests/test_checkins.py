import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.plans import checkins, reference_sql
from tabml.operators import nearby
from tabml.operators.blocks import nearest
from tabml.operators.cells import cut_cells, nearest_by_cells
from tests.oracle import assert_same

CASES = [
    (checkins.checkin_box, "checkin_box"),
    (checkins.checkin_time_features, "checkin_calendar"),
    (checkins.checkin_model_rows, "checkin_model_rows"),
    (checkins.checkin_standard_scale, "checkin_standard_scale"),
    (checkins.checkin_minmax_scale, "checkin_minmax_scale"),
    (checkins.checkin_knn_predict, "checkin_knn_predict"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, sql, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), reference_sql(sql), root)


def test_epoch_zero_is_a_thursday(spark):
    df = spark.createDataFrame([(1, 0), (2, 86399), (3, -1)], "row_id long, time long")
    got = {r.row_id: (r.day, r.hour, r.weekday) for r in checkins.with_calendar(df).collect()}
    assert got == {1: (1, 0, 3), 2: (1, 23, 3), 3: (31, 23, 2)}


def test_blocked_search_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(5)
    pts = rng.integers(0, 4, size=(300, 2)).astype(float)  # many exact distance ties
    rows = [(i, int(i % 7), [float(a), float(b)], i % 3) for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, lab int, v array<double>, fold int")
    got = nearest(df, df, "id", "id", "lab", "v", 4, fold="fold", block_rows=37)
    mine = {}
    for r in got.collect():
        mine.setdefault(r.id, []).append((r.rank, r.neighbour_id))
    for i in range(300):
        cand = [(float(np.sum((pts[i] - pts[j]) ** 2)), j) for j in range(300) if j % 3 != i % 3]
        want = [j for _, j in sorted(cand)[:4]]
        assert [j for _, j in sorted(mine[i])] == want


def test_grid_reports_every_k_and_fold(spark, sf001):
    rows = checkins.checkin_knn_grid(spark, sf001).collect()
    assert sorted((r.k, r.fold) for r in rows) == [(k, f) for k in (3, 5, 10) for f in range(5)]
    assert all(0 <= r.accuracy <= 1 for r in rows)


def test_place_prediction_chooses_one_k(spark, sf001, tmp_path):
    rows = checkins.checkin_place_prediction(spark, sf001, report_dir=str(tmp_path)).collect()
    folds = spark.read.parquet(f"{tmp_path}/fold_accuracy").collect()
    assert sorted((r.k, r.fold) for r in folds) == [(k, f) for k in (3, 5, 10) for f in range(5)]
    for r in rows:
        assert abs(r.cv_accuracy - np.mean([f.accuracy for f in folds if f.k == r.k])) < 1e-9
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].test_accuracy is not None
    best = max(r.cv_accuracy for r in rows)
    assert chosen[0].cv_accuracy == best
    assert chosen[0].k == min(r.k for r in rows if r.cv_accuracy == best)


def test_approximate_search_predicts_every_held_out_row(spark, sf001):
    out = checkins.checkin_knn_approx(spark, sf001)
    n = spark.read.parquet(f"{sf001}/checkins.parquet").count()
    assert out.count() == -(-n // 4)
    assert out.where("predicted is null").isEmpty()
    acc = out.agg(F.avg((F.col("predicted") == F.col("place_id")).cast("double"))).first()[0]
    assert acc > 0.05


def test_blocked_search_with_a_repeated_reference_id_matches_brute_force(spark):
    # 200 reference rows share one id; the 4 nearest distances must still be exact
    rng = np.random.default_rng(11)
    ref_pts = rng.normal(size=(260, 3))
    ids = [999] * 200 + list(range(60))
    ref = spark.createDataFrame([(int(i), 1, [float(x) for x in p]) for i, p in zip(ids, ref_pts)],
                                "rid long, lab int, v array<double>")
    q_pts = rng.normal(size=(40, 3))
    query = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(q_pts)],
                                  "qid long, v array<double>")
    got = nearest(query, ref, "qid", "rid", "lab", "v", 4, block_rows=16)
    mine = {}
    for r in got.collect():
        mine.setdefault(r.qid, []).append(r.dist)
    for i in range(40):
        want = np.sort(np.sqrt(((ref_pts - q_pts[i]) ** 2).sum(axis=1)))[:4]
        assert np.allclose(sorted(mine[i]), want, rtol=1e-12, atol=1e-12)


def test_search_by_cells_matches_brute_force(spark):
    # Exact ties, a crowd of equal points, and points far from any other.
    rng = np.random.default_rng(8)
    pts = np.concatenate([rng.integers(0, 12, (500, 3)), np.full((150, 3), 5), rng.integers(300, 900, (10, 3))]).astype(float)
    df = spark.createDataFrame([(i, i % 7, [float(x) for x in p], i % 3) for i, p in enumerate(pts)],
                               "id long, lab int, v array<double>, fold int").repartition(3)
    for fold in (None, "fold"):
        mine = {}
        for r in nearest_by_cells(df, df, "id", "id", "lab", "v", 4, fold=fold, cell_rows=40).collect():
            mine.setdefault(r.id, []).append((r["rank"], r.neighbour_id, r.lab))
        for i, p in enumerate(pts):
            others = [j for j in range(len(pts)) if not fold or j % 3 != i % 3]
            want = sorted(others, key=lambda j: (float(np.sum((pts[j] - p) ** 2)), j))[:4]
            assert sorted(mine[i]) == [(n, j, j % 7) for n, j in enumerate(want, 1)]


def test_few_cells_are_near_a_point():
    pts = np.random.default_rng(2).random((20_000, 2))
    cells = cut_cells(pts[:4000], 8)
    assert np.bincount(cells.of(pts)).max() < 4 * len(pts) / 256
    which, found = cells.within(pts[:1000], np.full(1000, 0.01))
    assert len(found) < 3 * 1000
    assert set(zip(range(1000), cells.of(pts[:1000]))) <= set(zip(which.tolist(), found.tolist()))


def test_search_in_memory_compares_few_pairs(monkeypatch):
    rng = np.random.default_rng(6)
    points, rows = rng.random((2000, 4)), rng.random((20_000, 4))
    compared = []
    monkeypatch.setattr(nearby, "squares", lambda a, b, all_of=nearby.squares: compared.append(len(a) * len(b)) or all_of(a, b))
    which, found, dist = nearby.closest(points, rows, 5)
    assert sum(compared) < len(points) * len(rows) / 8
    for i in range(0, 2000, 100):
        away = np.square(rows - points[i]).sum(axis=1)
        assert found[which == i].tolist() == np.argsort(away, kind="stable")[:5].tolist()


def test_search_by_cells_stays_inside_boxes(spark):
    pts = np.random.default_rng(9).integers(0, 40, (1500, 3)) / 4
    df = spark.createDataFrame([(i, 0, p.tolist(), [*(p[:2] - 1).tolist(), *(p[:2] + 1).tolist()]) for i, p in enumerate(pts)],
                               "id long, lab int, v array<double>, box array<double>")
    mine = {}
    for r in nearest_by_cells(df, df, "id", "id", "lab", "v", 4, box="box", cell_rows=100).collect():
        mine.setdefault(r.id, []).append((r["rank"], r.neighbour_id))
    for i, p in enumerate(pts):
        inside = np.flatnonzero(((pts[:, :2] >= p[:2] - 1) & (pts[:, :2] < p[:2] + 1)).all(axis=1))
        want = sorted(inside, key=lambda j: (float(np.sum((pts[j] - p) ** 2)), j))[:4]
        assert sorted(mine[i]) == list(enumerate(want, 1))
