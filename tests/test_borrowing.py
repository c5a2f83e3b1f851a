import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators.drift import distribution_gaps
from tabml.plans import borrowing, credit


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_windows_equal_features_built_one_at_a_time(spark, tables, request):
    t = credit.load(spark, request.getfixturevalue(tables), labels=False)
    got = borrowing.features_by_window(t, (1, 3, 4)).toPandas()
    for months in (1, 3, 4):
        want = credit.user_features(t, months, label_month=None).toPandas()
        mine = got[got.months == months][want.columns]
        order = list(want.columns)
        np.testing.assert_allclose(mine.sort_values(order).to_numpy(float), want.sort_values(order).to_numpy(float),
                                   rtol=1e-9, atol=1e-9)


def _borrowed(t, month):
    rows = t["credit_loans"].distinct().where(F.col("loan_time").startswith(month)).toPandas()
    rows["money"] = (5.0 ** rows.loan_amount - 1).round()
    return rows.groupby("uid").money.sum()


def test_backtest_equals_a_ridge_regression_in_numpy(spark, sf0001, tmp_path):
    t = credit.load(spark, sf0001, labels=False)
    got = borrowing.loan_forecast_backtest(spark, sf0001, str(tmp_path / "errors")).toPandas()
    errors = {r.month: r for r in spark.read.parquet(str(tmp_path / "errors")).collect()}
    assert set(errors) == {"2016-10", "2016-11"}
    for month in (10, 11):
        train, later = (credit.user_features(t, m, label_month=None).toPandas().set_index("uid") for m in (month - 9, month - 8))
        y = _borrowed(t, f"2016-{month - 1:02d}").reindex(train.index).fillna(0).to_numpy()
        mean, std = train.mean(), train.std(ddof=0).replace(0, 1)
        x, z = (((d - mean) / std).to_numpy() for d in (train, later))
        w = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ ((y - y.mean()) / y.std()))
        want = np.maximum(z @ w * y.std() + y.mean(), 0)
        mine = got[got.month == f"2016-{month}"].set_index("uid").loc[later.index]
        actual = _borrowed(t, f"2016-{month}").reindex(later.index).fillna(0)
        np.testing.assert_allclose(mine.predicted, want, rtol=1e-6, atol=1e-4)
        assert (mine.actual == actual).all()
        assert errors[f"2016-{month}"].mse == pytest.approx(((want - actual) ** 2).mean())
        last = _borrowed(t, f"2016-{month - 1:02d}").reindex(later.index).fillna(0)
        assert errors[f"2016-{month}"].repeat_mse == pytest.approx(((last - actual) ** 2).mean())


def test_later_activity_never_changes_a_forecast(spark, sf0001):
    t = credit.load(spark, sf0001, labels=False)
    time = {"credit_orders": "buy_time", "credit_loans": "loan_time", "page_clicks": "click_time"}
    past = t | {name: t[name].where(F.col(c) < "2016-10") for name, c in time.items()}
    full, cut = (borrowing.backtest(x, [10]).select("uid", "predicted").toPandas().set_index("uid").sort_index() for x in (t, past))
    np.testing.assert_allclose(full.predicted, cut.predicted, rtol=1e-9, atol=1e-6)


def _gap(a, b):
    values = np.union1d(a, b)
    return max(abs((a <= v).mean() - (b <= v).mean()) for v in values)


def test_drift_equals_brute_force(spark, sf0001):
    t = credit.load(spark, sf0001, labels=False)
    train, later = (credit.user_features(t, m, label_month=None).toPandas() for m in (3, 4))
    got = {r.feature: r for r in borrowing.credit_feature_drift(spark, sf0001).collect()}
    assert set(got) == set(credit.FEATURES)
    for c, r in got.items():
        a, b = train[c].to_numpy(float), later[c].to_numpy(float)
        assert r.train_mean == pytest.approx(a.mean()) and r.score_mean == pytest.approx(b.mean())
        assert r["shift"] == pytest.approx((b.mean() - a.mean()) / (a.std() or 1), abs=1e-9)
        assert r.gap == pytest.approx(_gap(a.round(6), b.round(6)), abs=1e-9)
    assert all(got[c].gap == 0 and got[c]["shift"] == 0 for c in ("age", "sex", "limit"))


def test_gaps_with_ties_a_hot_value_and_missing_values(spark):
    rng = np.random.default_rng(5)
    rows = [(g, None if rng.random() < 0.1 else float(v), bool(rng.random() < 0.4))
            for g in "ab" for v in np.where(rng.random(700) < 0.4, 3, rng.integers(0, 60, 700))]
    rows += [("one sided", 1.0, True)]
    df = spark.createDataFrame(rows, "g string, v double, later boolean")
    got = dict(distribution_gaps(df, "g", "v", F.col("later")).collect())
    for g in "ab":
        a, b = (np.array([v for h, v, later in rows if h == g and v is not None and later == side]) for side in (False, True))
        assert got[g] == pytest.approx(_gap(a, b), abs=1e-12)
    assert got["one sided"] is None
