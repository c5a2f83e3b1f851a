"""Borrowing features as they stood at the end of several months, and jobs that compare months.

A forecast is only as good as its past ones, and those must be repeated with what was known at
the time. Each log is therefore reduced once, to sums per user and month, and the sums are added
up for every window of months. Two things depend on the window itself: a missing price
takes its category's mean price so far, and a page counts from the first month in which the user
saw it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import month_number, safe_div
from tabml.operators.drift import distribution_gaps
from tabml.plans.credit import (FEATURES, START_MONTH, decoded_orders, fit_borrowing, forecast_amount, load, loan_rows,
                                monthly_borrowing, order_measures, with_differences)
from tabml.session import fresh_dir, materialize

YEAR = 2016


def _each_window(windows: Sequence[int]) -> Column:
    return F.explode(F.array(*[F.lit(w) for w in windows])).alias("months")


def _add_up(monthly: DataFrame, key: str, windows: Sequence[int]) -> DataFrame:
    """Sums per ``key`` and window (its length in ``months``) of sums per ``key`` and month."""
    sums = [c for c in monthly.columns if c not in (key, "month")]
    return (monthly.select("*", _each_window(windows)).where(F.col("month") < START_MONTH + F.col("months"))
            .groupBy(key, "months").agg(*[F.sum(c).alias(c) for c in sums]))


def _sum_and_count(*columns: str) -> list[Column]:
    return [f(c).alias(f"{c}_{name}") for c in columns for name, f in (("sum", F.sum), ("n", F.count))]


def _mean(column: str) -> Column:
    return safe_div(F.col(f"{column}_sum").cast("double"), F.col(f"{column}_n"))


def _per_month(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)) / F.col("months").cast("double")


def order_windows(orders: DataFrame, windows: Sequence[int]) -> DataFrame:
    """The six spending features per user and window."""
    rows = decoded_orders(orders, max(windows))
    sums = [F.count(F.lit(1)).alias("orders"), *_sum_and_count("real_price", "per_price", "discount_ratio", "discount")]
    missing = F.coalesce(F.col("price") <= 0, F.lit(False))
    priced = _add_up(order_measures(rows.where(~missing)).groupBy("uid", "month").agg(*sums), "uid", windows)

    prices = rows.where(F.col("price") != 0).groupBy("cate_id", "month").agg(*_sum_and_count("price"))
    means = _add_up(prices, "cate_id", windows).select("cate_id", "months", _mean("price").alias("price"))
    imputed = (rows.where(missing).drop("price").select("*", _each_window(windows))
               .where(F.col("month") < START_MONTH + F.col("months")).join(means, ["cate_id", "months"], "left"))
    imputed = order_measures(imputed).groupBy("uid", "months").agg(*sums)

    both = priced.unionByName(imputed)
    return (both.groupBy("uid", "months").agg(*[F.sum(c).alias(c) for c in both.columns[2:]])
            .select("uid", "months", _mean("real_price").alias("price_sum_mean"), _mean("per_price").alias("price_mean"),
                    _mean("discount_ratio").alias("discount_ratio_mean"), _per_month("orders").alias("buy_count_month"),
                    _per_month("real_price_sum").alias("price_sum_month"),
                    _per_month("discount_sum").alias("discount_sum_month")))


def loan_windows(loans: DataFrame, windows: Sequence[int]) -> DataFrame:
    """The five borrowing features per user and window."""
    monthly = loan_rows(loans, max(windows)).groupBy("uid", "month").agg(
        F.count(F.lit(1)).alias("loans"), *_sum_and_count("amount", "instalment", "plannum"))
    return _add_up(monthly, "uid", windows).select(
        "uid", "months", _per_month("amount_sum").alias("loan_sum_month"), _per_month("loans").alias("loan_count_month"),
        _per_month("instalment_sum").alias("ave_loan_sum"), _mean("amount").alias("loan_mean"),
        _mean("plannum").alias("plannum_mean"))


def click_windows(clicks: DataFrame, windows: Sequence[int]) -> DataFrame:
    """The two browsing features per user and window."""
    rows = (clicks.select("uid", "pid", month_number("click_time").alias("month"))
            .where(F.col("month") < START_MONTH + max(windows)))
    views = rows.groupBy("uid", "month").agg(F.count(F.lit(1)).alias("views"), F.lit(0).cast("long").alias("pages"))
    first_seen = rows.where(F.col("pid").isNotNull()).groupBy("uid", "pid").agg(F.min("month").alias("month"))
    pages = first_seen.groupBy("uid", "month").agg(F.lit(0).cast("long").alias("views"), F.count(F.lit(1)).alias("pages"))
    return _add_up(views.unionByName(pages), "uid", windows).select(
        "uid", "months", _per_month("views").alias("click_count_month"), F.col("pages").alias("click_class_month"))


def features_by_window(t: dict[str, DataFrame], windows: Sequence[int]) -> DataFrame:
    """The 18 forecast features of every borrower over each number of ``months`` in ``windows``.

    For one window they equal those of :func:`tabml.plans.credit.user_features`."""
    out = t["credit_users"].select("uid", "age", "sex", "limit", _each_window(windows))
    for part in (order_windows(t["credit_orders"], windows), loan_windows(t["credit_loans"], windows),
                 click_windows(t["page_clicks"], windows)):
        out = out.join(part, ["uid", "months"], "left")
    return with_differences(out, F.col("months").cast("double")).na.fill(0, FEATURES).select("uid", "months", *FEATURES)


def _borrowed_after(loans: DataFrame, months: int, name: str) -> DataFrame:
    """Borrowing by user in the month that comes ``months`` after a window's last one."""
    window = F.substring("month", 6, 2).cast("int") - (START_MONTH - 1 + months)
    return (monthly_borrowing(loans).where(F.col("month").startswith(f"{YEAR}-"))
            .select("uid", window.alias("months"), F.col("borrowed").alias(name)))


def backtest(t: dict[str, DataFrame], targets: Sequence[int]) -> DataFrame:
    """Forecast the borrowing of each month in ``targets`` with what was known before it.

    The model learns from the window that ends two months before the target, whose next month is
    known by then, and scores the window that ends one month before it. Returns ``predicted``,
    ``actual`` and ``last``, the borrowing of the month before, per month and user."""
    windows = sorted({m - START_MONTH - back for m in targets for back in (0, 1)})
    known = features_by_window(t, windows)
    for months, name in ((1, "actual"), (0, "last")):
        known = known.join(_borrowed_after(t["credit_loans"], months, name), ["uid", "months"], "left")
    known = materialize(known.na.fill(0, ["actual", "last"]), "known-by-month")
    forecasts = []
    for m in targets:
        window = m - START_MONTH
        model = fit_borrowing(known.where(F.col("months") == window - 1), "actual")
        forecasts.append(known.where(F.col("months") == window).select(
            F.lit(f"{YEAR}-{m:02d}").alias("month"), "uid", forecast_amount(model).alias("predicted"), "actual", "last"))
    return reduce(DataFrame.unionByName, forecasts)


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Each month's mean squared error, beside that of predicting the last month's borrowing again."""
    return forecasts.groupBy("month").agg(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("mse"),
                                          F.avg(F.pow(F.col("last") - F.col("actual"), 2).cast("double")).alias("repeat_mse"))


def feature_drift(features: DataFrame, train: int, later: int) -> DataFrame:
    """How far each feature moves from the window of ``train`` months to that of ``later`` months.

    ``shift`` is the move of the mean in training deviations, ``gap`` the largest difference between
    the shares of users at or below any value."""
    values = features.select("months", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES])).alias("f")) \
        .select("months", "f.*")
    first, second = (F.when(F.col("months") == m, F.col("value")) for m in (train, later))
    means = (values.groupBy("feature").agg(F.avg(first).alias("train_mean"), F.avg(second).alias("score_mean"),
                                           F.stddev_pop(first).alias("_std")))
    gaps = distribution_gaps(values.withColumn("value", F.round("value", 6)), "feature", "value", F.col("months") == later)
    std = F.when(F.col("_std") == 0, 1.0).otherwise(F.col("_std"))
    return means.join(gaps, "feature").select(
        "feature", "train_mean", "score_mean", ((F.col("score_mean") - F.col("train_mean")) / std).alias("shift"), "gap")


# --- jobs over a folder of tables --------------------------------------------------------

def loan_forecast_backtest(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Repeat the borrowing forecast for October and November, and set it beside what users borrowed.
    The errors of each month are written to ``report_dir``."""
    forecasts = materialize(backtest(load(spark, root, labels=False), (10, 11)), "backtest")
    backtest_errors(forecasts).write.parquet(report_dir or fresh_dir(spark, "backtest-errors"))
    return forecasts.drop("last")


def credit_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the forecast's features move between training (three months) and scoring (four)."""
    features = materialize(features_by_window(load(spark, root, labels=False), (3, 4)), "credit-features")
    return feature_drift(features, 3, 4)
