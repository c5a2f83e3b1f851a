import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators.linear import LinearModel, fit_gradient, fit_logistic, fit_ridge
from tabml.operators.scaling import fit_standard
from tabml.plans import passengers, prices, reference_sql, tumours
from tests.oracle import assert_same

CASES = [
    (tumours.tumour_clean, "tumour_clean"),
    (tumours.tumour_variance_select, "tumour_variance"),
    (prices.price_regression_table, "price_regression_rows"),
    (passengers.passenger_imputation, "passenger_imputation"),
    (passengers.passenger_features, "passenger_features"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, sql, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), reference_sql(sql), root)


def _standardised(x):
    sd = x.std(axis=0)
    sd[sd == 0] = 1
    return (x - x.mean(axis=0)) / sd


def _price_arrays(spark, root):
    pdf = prices.price_regression_table(spark, root).toPandas()
    x = np.stack(pdf.features.map(np.asarray))
    return _standardised(x), _standardised(pdf.label.to_numpy()[:, None])[:, 0]


@pytest.mark.parametrize("job,alpha", [(prices.linear_regression_fit, 0.0), (prices.ridge_regression_fit, 1.0)])
def test_closed_form_weights(spark, sf001, job, alpha):
    x, y = _price_arrays(spark, sf001)
    w = np.linalg.solve(x.T @ x + alpha * np.eye(4), x.T @ y)
    got = {r.name: r.weight for r in job(spark, sf001).collect()}
    assert np.allclose([got[n] for n in prices.FEATURES], w, atol=1e-8)
    assert abs(got["intercept"]) < 1e-9


def test_gradient_reaches_the_penalised_optimum(spark, sf001):
    x, y = _price_arrays(spark, sf001)
    n = len(y)
    w = np.linalg.solve(x.T @ x / n + 1e-4 * np.eye(4), x.T @ y / n)
    got = {r.name: r.weight for r in prices.gradient_regression_fit(spark, sf001).collect()}
    assert np.allclose([got[f] for f in prices.FEATURES], w, atol=1e-7)


def test_regression_comparison_rows(spark, sf001):
    rows = {r.model: r.mse for r in prices.regression_comparison(spark, sf001).collect()}
    assert set(rows) == {"linear", "gradient", "ridge"} and all(v >= 0 for v in rows.values())


def test_logistic_matches_newton(spark, sf001):
    pdf = tumours.tumour_clean(spark, sf001).toPandas()
    x = _standardised(pdf[tumours.TUMOUR_SCORES].to_numpy(float))
    y = (pdf.tumour_class == 4).to_numpy(float)
    xa = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[-1, -1] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (p - y) + pen @ theta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        theta -= np.linalg.solve(hess, grad)
    got = {r.name: r.weight for r in tumours.tumour_logistic_fit(spark, sf001).collect()}
    mine = np.array([got[n] for n in tumours.TUMOUR_SCORES] + [got["intercept"]])
    assert np.allclose(mine, theta, atol=1e-4)


def test_tumour_pca_matches_numpy(spark, sf001):
    pdf = tumours.tumour_clean(spark, sf001).toPandas()
    x = pdf[tumours.TUMOUR_SCORES].to_numpy(float)
    xc = x - x.mean(0)
    w, v = np.linalg.eigh(xc.T @ xc)
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    k = int(np.searchsorted(np.cumsum(w / w.sum()), 0.9, side="right") + 1)
    rows = sorted(tumours.tumour_pca(spark, sf001).collect())
    assert [r.component for r in rows] == list(range(1, k + 1))
    for r in rows:
        vec = v[:, r.component - 1]
        vec = vec * np.sign(vec[np.abs(vec).argmax()])
        assert abs(r.share - w[r.component - 1] / w.sum()) < 1e-9
        assert np.allclose(r.loadings, vec, atol=1e-6)


def test_saved_model_scores_identically(spark, tmp_path):
    df = spark.createDataFrame([(float(i), float(i % 3), 2.0 * i + (i % 3)) for i in range(40)], "a double, b double, y double")
    xs, ys = fit_standard(df, ["a", "b"]), fit_standard(df, ["y"])
    model = fit_ridge(df, ["a", "b"], "y", xs, ys, 1.0)
    model.save(spark, str(tmp_path / "m"))
    again = LinearModel.load(spark, str(tmp_path / "m"))
    assert again == model
    a = df.select(model.predict().alias("p")).collect()
    b = df.select(again.predict().alias("p")).collect()
    assert a == b


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "c double, x double")
    st = fit_standard(df, ["c", "x"])
    got = df.select(st.scale("c").alias("c"), st.scale("x").alias("x")).collect()
    assert [r.c for r in got] == [0.0, 0.0, 0.0]
    assert np.allclose([r.x for r in got], [-1.224745, 0, 1.224745], atol=1e-6)


def test_diagnosis_reload_scores_all_clean_rows(spark, sf001):
    out = tumours.diagnosis_model_reload(spark, sf001)
    n = tumours.tumour_clean(spark, sf001).count()
    rows = out.collect()
    assert len(rows) == n
    assert all(0 <= r.probability <= 1 and r.predicted == (4 if r.probability > 0.5 else 2) for r in rows)


def test_folds_are_balanced_within_class(spark, sf001):
    rows = passengers.passenger_folds(spark, sf001).groupBy("Survived", "fold").count().collect()
    by = {}
    for r in rows:
        by.setdefault(r.Survived, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 3 for v in by.values())


def test_folds_do_not_depend_on_partitioning(spark, sf001):
    a = passengers.passenger_folds(spark, sf001).collect()
    p = spark.read.parquet(f"{sf001}/passengers.parquet").repartition(7)
    from tabml.operators.ranking import stratified_folds
    b = stratified_folds(p.select("PassengerId", "Survived"), ["PassengerId"], "Survived", 3,
                         passengers.SEED).select("PassengerId", "Survived", "fold").collect()
    assert sorted(a) == sorted(b)


def test_tree_leaves_predict_their_training_share(spark, sf001):
    out = passengers.survival_decision_tree(spark, sf001).collect()
    assert all(r.predicted == int(r.probability > 0.5) for r in out)
    prof = passengers.tree_node_profile(spark, sf001).collect()
    root = [r for r in prof if r.depth == 0][0]
    leaves = [r for r in prof if r.split == "leaf"]
    assert sum(r.rows for r in leaves) == root.rows
    # A leaf predicts the class that most of its training rows have.
    assert all(r.prediction == int(r.positives > r.negatives) for r in leaves if r.positives != r.negatives)


def test_passenger_values_that_differ_in_case_alone(spark):
    from tabml.plans import passengers

    # Made-up passengers whose ports differ only in case.
    clean = spark.createDataFrame([(1, "C"), (2, "c"), (3, "C")], "PassengerId long, Embarked string")
    rows = passengers.encode_wide(clean, ["Embarked=C", "Embarked=c"]).orderBy("PassengerId").collect()
    assert [r.features.toArray().tolist() for r in rows] == [[1, 0], [0, 1], [1, 0]]
