"""Next-month borrowing forecast from monthly credit logs.

Per-borrower features come from three activity logs (purchases, loans, page
views) cut to the first ``M`` months of the year, counted from August. Each log
is reduced with a single ``groupBy("uid").agg(...)``; partial aggregation runs
before the shuffle, so a borrower holding a large share of the rows costs one
partial row per task. The per-log aggregates are left-joined onto the borrower
table, which keeps every borrower.

A ridge model on standardised features and target is fitted on three months
(August to October) against November's borrowing, saved with its scalers, and
applied to features rebuilt over four months to forecast December.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import (decode_amount, decode_amount_long, floor_at_zero,
                                     month_number, safe_div, year_month)
from tabml.operators.linear import LinearModel, fit_ridge
from tabml.operators.ranking import holdout_split
from tabml.operators.scaling import StandardStats, fit_standard
from tabml.session import fresh_dir, materialize
from tabml.sources.tables import read_table
from tabml.sources.versioned import merge_replace, read_version

START_MONTH = 8          # the logs start in August
LABEL_MONTH = "2016-11"  # the month whose borrowing the training features predict
SEED = 20160801

ORDER_FEATURES = ["price_sum_mean", "price_mean", "discount_ratio_mean", "buy_count_month",
                  "price_sum_month", "discount_sum_month"]
LOAN_FEATURES = ["loan_sum_month", "loan_count_month", "ave_loan_sum", "loan_mean", "plannum_mean"]
CLICK_FEATURES = ["click_count_month", "click_class_month"]
# The 18 model inputs, in table order.
FEATURES = ["age", "sex", *ORDER_FEATURES, *LOAN_FEATURES, *CLICK_FEATURES, "limit", "diff_mean", "diff"]
CREDIT_TABLES = ["credit_users", "credit_orders", "credit_loans", "page_clicks", "loan_totals"]
TIME_COLUMN = {"credit_orders": "buy_time", "credit_loans": "loan_time",
               "page_clicks": "click_time", "loan_totals": "month"}


def load(spark: SparkSession, root: str, labels: bool = True) -> dict[str, DataFrame]:
    """The credit tables; scoring needs no ``labels`` and runs where that table is missing."""
    return {t: read_table(spark, root, t) for t in CREDIT_TABLES if labels or t != "loan_totals"}


def _in_window(time_col: str, months: int, start: int = START_MONTH):
    """The month expression and the filter on the derived ``month`` column."""
    return month_number(time_col), F.col("month").isNotNull() & (F.col("month") < F.lit(start + months))


def decoded_orders(orders: DataFrame, months: int) -> DataFrame:
    """Purchase rows of the window with decoded money. Missing price, quantity and discount count as 0."""
    month, keep = _in_window("buy_time", months)
    return (orders.select("uid", "buy_time", "cate_id",
                          F.coalesce("price", F.lit(0.0)).alias("price"),
                          F.coalesce("qty", F.lit(0)).alias("qty"),
                          F.coalesce("discount", F.lit(0.0)).alias("discount"))
            .withColumn("month", month).where(keep)
            .withColumn("price", decode_amount("price"))
            .withColumn("discount", decode_amount("discount")))


def order_measures(rows: DataFrame) -> DataFrame:
    """Add what was paid, the price of one piece and the share of the discount to priced purchase rows."""
    gross = F.col("price") * F.col("qty")
    return (rows.withColumn("real_price", floor_at_zero(gross - F.col("discount")))
            .withColumn("per_price", safe_div(F.col("real_price") + F.col("discount"), F.col("qty")))
            .withColumn("discount_ratio", F.lit(1.0) - safe_div(F.col("real_price"), gross)))


def clean_orders(orders: DataFrame, months: int) -> DataFrame:
    """Purchase rows of the window with decoded money, imputed prices and the
    row-level measures real_price, per_price and discount_ratio.

    A price of 0 or less takes the mean decoded non-zero price of its category among the kept rows.
    """
    rows = decoded_orders(orders, months)
    # Category means come from one aggregate (a row per category) joined back;
    # the join is broadcast at run time when the aggregate is small.
    cate_mean = (rows.where(F.col("price") != 0).groupBy("cate_id")
                 .agg(F.avg("price").alias("cate_mean_price")))
    priced = (rows.join(cate_mean, "cate_id", "left")
              .withColumn("price", F.when(F.col("price") <= 0, F.col("cate_mean_price"))
                          .otherwise(F.col("price"))))
    return (order_measures(priced)
            .select("uid", "month", "cate_id", "qty", "price", "discount", "real_price",
                    "per_price", "discount_ratio"))


def _per_user(users: DataFrame, agg: DataFrame, columns: list[str]) -> DataFrame:
    return users.select("uid").join(agg, "uid", "left").na.fill(0, columns).select("uid", *columns)


def order_aggregates(orders: DataFrame, months: int) -> DataFrame:
    m = F.lit(float(months))
    return clean_orders(orders, months).groupBy("uid").agg(
        F.avg("real_price").alias("price_sum_mean"),
        F.avg("per_price").alias("price_mean"),
        F.avg("discount_ratio").alias("discount_ratio_mean"),
        (F.count(F.lit(1)) / m).alias("buy_count_month"),
        (F.coalesce(F.sum("real_price"), F.lit(0.0)) / m).alias("price_sum_month"),
        (F.coalesce(F.sum("discount"), F.lit(0.0)) / m).alias("discount_sum_month"))


def order_features(users: DataFrame, orders: DataFrame, months: int = 3) -> DataFrame:
    """Six spending features per borrower; borrowers without purchases get 0."""
    return _per_user(users, order_aggregates(orders, months), ORDER_FEATURES)


def loan_rows(loans: DataFrame, months: int) -> DataFrame:
    """Loan rows of the window with month, decoded amount and per-instalment repayment."""
    month, keep = _in_window("loan_time", months)
    return (loans.withColumn("month", month).where(keep)
            .withColumn("amount", decode_amount_long("loan_amount"))
            .withColumn("instalment", safe_div(F.col("amount").cast("double"), F.col("plannum")))
            .select("uid", "month", "amount", "plannum", "instalment"))


def loan_aggregates(loans: DataFrame, months: int) -> DataFrame:
    m = F.lit(float(months))
    return loan_rows(loans, months).groupBy("uid").agg(
        (F.coalesce(F.sum("amount"), F.lit(0)) / m).alias("loan_sum_month"),
        (F.count(F.lit(1)) / m).alias("loan_count_month"),
        (F.coalesce(F.sum("instalment"), F.lit(0.0)) / m).alias("ave_loan_sum"),
        F.avg("amount").alias("loan_mean"),
        F.avg("plannum").alias("plannum_mean"))


def loan_features(users: DataFrame, loans: DataFrame, months: int = 3) -> DataFrame:
    """Five borrowing features per borrower; borrowers without loans get 0."""
    return _per_user(users, loan_aggregates(loans, months), LOAN_FEATURES)


def click_aggregates(clicks: DataFrame, months: int) -> DataFrame:
    month, keep = _in_window("click_time", months)
    # The exact distinct count is planned as a partial aggregate on (uid, pid)
    # first, so the hot user contributes one row per page id and task.
    return (clicks.select("uid", "pid", month.alias("month")).where(keep).groupBy("uid")
            .agg((F.count(F.lit(1)) / F.lit(float(months))).alias("click_count_month"),
                 F.count_distinct("pid").alias("click_class_month")))


def click_features(users: DataFrame, clicks: DataFrame, months: int = 3) -> DataFrame:
    """Page views per month and distinct pages per borrower; 0 without views."""
    return _per_user(users, click_aggregates(clicks, months), CLICK_FEATURES)


def label_rows(totals: DataFrame) -> DataFrame:
    """Decoded monthly borrowing, one row per (uid, month); repeated rows collapse."""
    return (totals.dropDuplicates(["uid", "month"])
            .select("uid", "month", decode_amount_long("loan_sum").alias("loan_sum")))


def with_differences(rows: DataFrame, months: Column) -> DataFrame:
    """Decode the limit, and set spending against borrowing and borrowing against the limit."""
    return (rows.withColumn("limit", decode_amount_long("limit"))
            .withColumn("diff_mean", F.col("price_sum_month") - F.col("loan_sum_month"))
            .withColumn("diff", F.col("loan_sum_month") * months - F.col("limit")))


def user_features(t: dict[str, DataFrame], months: int = 3,
                  label_month: str | None = LABEL_MONTH) -> DataFrame:
    """One row per borrower with the 18 features over ``months`` months and, when
    ``label_month`` is given, that month's decoded borrowing as ``loan_sum``.

    The two difference features are taken before missing values become 0, so a
    borrower lacking orders or loans gets 0 rather than a one-sided difference.
    """
    users = t["credit_users"].select("uid", "age", "sex", "limit")
    out = (users.join(order_aggregates(t["credit_orders"], months), "uid", "left")
           .join(loan_aggregates(t["credit_loans"], months), "uid", "left")
           .join(click_aggregates(t["page_clicks"], months), "uid", "left"))
    out = with_differences(out, F.lit(float(months)))
    cols = ["uid", *FEATURES]
    if label_month is not None:
        label = (label_rows(t["loan_totals"]).where(F.col("month") == label_month)
                 .select("uid", "loan_sum"))
        out = out.join(label, "uid", "left")
        cols.append("loan_sum")
    out = out.na.fill(0, [c for c in cols if c != "uid"])
    return out.select(*[F.col(c).cast("bigint") if c in ("click_class_month", "limit", "loan_sum")
                        else F.col(c) for c in cols])


def feature_scaling(features: DataFrame) -> DataFrame:
    """Mean and population deviation (0 counts as 1) of every feature and the label."""
    cols = [c for c in features.columns if c != "uid"]
    st = fit_standard(features, cols)
    return features.sparkSession.createDataFrame(st.as_rows(), "feature string, mean double, std double")


def fit_borrowing(train: DataFrame, label: str = "loan_sum", alpha: float = 1.0) -> LinearModel:
    """Ridge regression of ``label`` on the features, all standardised with the statistics of ``train``."""
    stats = fit_standard(train, [*FEATURES, label])  # features and target in one pass
    x_stats = StandardStats(tuple(FEATURES), stats.means[:-1], stats.stds[:-1])
    y_stats = StandardStats((label,), stats.means[-1:], stats.stds[-1:])
    return fit_ridge(train, FEATURES, label, x_stats, y_stats, alpha)


def fit_forecast_model(features: DataFrame, seed: int = SEED, alpha: float = 1.0,
                       test_share: float = 0.25) -> tuple[LinearModel, float]:
    """The borrowing model of the training part, and its holdout MSE in ``loan_sum`` units."""
    # The split counts its input by hash, and the fit reads it four times (scalers, moments,
    # error, scoring). It is written once, so the logs are aggregated only once.
    features = materialize(features, "credit-features")
    split = holdout_split(features, ["uid"], seed, test_share)
    train = split.where(~F.col("in_test"))
    test = split.where(F.col("in_test"))
    model = fit_borrowing(train, alpha=alpha)
    mse = test.agg(F.avg(F.pow(model.predict() - F.col("loan_sum"), 2))).first()[0]
    return model, float(mse or 0.0)


def model_fit_report(spark: SparkSession, model: LinearModel, mse: float) -> DataFrame:
    return spark.createDataFrame([*model.weight_rows(), ("holdout_mse", mse)], "name string, value double")


def forecast_amount(model: LinearModel) -> Column:
    """The model's forecast in money units, raised to 0 when negative."""
    return F.greatest(F.coalesce(model.predict(), F.lit(0.0)), F.lit(0.0))


def score(model: LinearModel, features: DataFrame) -> DataFrame:
    """Forecast per borrower in ``loan_sum`` units, raised to 0 when negative."""
    return features.select("uid", forecast_amount(model).alias("12_loan_sum"))


def write_forecast(forecast: DataFrame, path: str) -> DataFrame:
    """Write ``(uid, 12_loan_sum)`` as CSV with a header and read it back."""
    forecast.write.option("header", True).csv(path)
    return (forecast.sparkSession.read.option("header", True)
            .schema("uid bigint, `12_loan_sum` double").csv(path))


# --- jobs over a folder of tables --------------------------------------------------------

def order_price_imputation(spark: SparkSession, root: str) -> DataFrame:
    return clean_orders(read_table(spark, root, "credit_orders"), 3)


def order_spend_features(spark: SparkSession, root: str) -> DataFrame:
    return order_features(read_table(spark, root, "credit_users"), read_table(spark, root, "credit_orders"), 3)


def loan_instalments(spark: SparkSession, root: str) -> DataFrame:
    return loan_rows(read_table(spark, root, "credit_loans"), 3)


def loan_borrow_features(spark: SparkSession, root: str) -> DataFrame:
    return loan_features(read_table(spark, root, "credit_users"), read_table(spark, root, "credit_loans"), 3)


def click_browse_features(spark: SparkSession, root: str) -> DataFrame:
    return click_features(read_table(spark, root, "credit_users"), read_table(spark, root, "page_clicks"), 3)


def credit_user_features(spark: SparkSession, root: str) -> DataFrame:
    return user_features(load(spark, root), 3)


def credit_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    return user_features(load(spark, root, labels=False), 4, label_month=None)


def credit_feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    return feature_scaling(user_features(load(spark, root), 3))


def credit_holdout_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return holdout_split(user_features(load(spark, root), 3).select("uid"), ["uid"], seed, 0.25)


def loan_model_fit(spark: SparkSession, root: str, model_path: str | None = None,
                   seed: int = SEED) -> DataFrame:
    """Fit, save (model and both scalers) and report weights and holdout MSE."""
    model, mse = fit_forecast_model(user_features(load(spark, root), 3), seed)
    model.save(spark, model_path or fresh_dir(spark, "loan-model"))
    return model_fit_report(spark, model, mse)


def loan_forecast(spark: SparkSession, root: str, out_dir: str | None = None,
                  seed: int = SEED) -> DataFrame:
    """Train on three months, save, reload, score four months, write the CSV."""
    out_dir = out_dir or fresh_dir(spark, "loan-forecast")
    t = load(spark, root)
    model, mse = fit_forecast_model(user_features(t, 3), seed)
    model.save(spark, f"{out_dir}/model")
    model_fit_report(spark, model, mse).write.parquet(f"{out_dir}/fit_report")
    reloaded = LinearModel.load(spark, f"{out_dir}/model")
    return write_forecast(score(reloaded, user_features(t, 4, label_month=None)), f"{out_dir}/forecast")


def loan_forecast_scoring(spark: SparkSession, root: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Score every borrower with the model and scalers that :func:`loan_model_fit` saved at
    ``model_path``. Nothing is fitted, and the labels aren't read."""
    model = LinearModel.load(spark, model_path)
    features = user_features(load(spark, root, labels=False), 4, label_month=None)
    return write_forecast(score(model, features), out_dir or fresh_dir(spark, "loan-scores"))


def credit_feature_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge a fresh three-month feature build into a kept table by uid."""
    table_path = table_path or fresh_dir(spark, "credit-features")
    build = user_features(load(spark, root), 3)
    merge_replace(spark, table_path, build, ["uid"])
    return read_version(spark, table_path, build.schema)


def loan_label_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the decoded monthly labels into a kept label table by (uid, month)."""
    table_path = table_path or fresh_dir(spark, "loan-labels")
    labels = label_rows(read_table(spark, root, "loan_totals"))
    merge_replace(spark, table_path, labels, ["uid", "month"])
    return read_version(spark, table_path, labels.schema)


def validate_logs(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each credit log with ``reason``: NULL for a good row, else why it is bad.

    A row is bad when its uid is NULL or its time text has no month 1..12 as
    second dash-separated field; everything else is kept, NULLs included."""
    out = {}
    for name, df in t.items():
        reason = F.when(F.col("uid").isNull(), F.lit("null uid"))
        if name in TIME_COLUMN:
            tc = TIME_COLUMN[name]
            reason = reason.when(F.col(tc).isNull(), F.lit(f"null {tc}")) \
                           .when(~F.coalesce(month_number(tc).between(1, 12), F.lit(False)), F.lit(f"unreadable {tc}"))
        out[name] = df.withColumn("reason", reason)
    return out


def monthly_borrowing(loans: DataFrame) -> DataFrame:
    """What each user borrowed in each month (``yyyy-MM``), as ``borrowed``. Copies of a loan
    count once, loans without a readable time not at all."""
    readable = F.try_to_timestamp("loan_time", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return (loans.where(readable).distinct().groupBy("uid", year_month("loan_time").alias("month"))
            .agg(F.coalesce(F.sum(decode_amount_long("loan_amount")), F.lit(0)).alias("borrowed")))


def reconcile_labels(totals: DataFrame, loans: DataFrame) -> DataFrame:
    """Set each user's monthly borrowing label beside the sum of their logged loans.

    Compared are the months that ``totals`` has. Copies of a loan count once, loans without a
    readable time not at all. A side without rows is null; ``status`` tells which side that is,
    or whether the sums match."""
    labels = label_rows(totals).select("uid", "month", F.col("loan_sum").alias("label_sum"), F.lit(True).alias("_label"))
    logged = (monthly_borrowing(loans).join(totals.select("month").distinct(), "month", "left_semi")
              .select("uid", "month", F.col("borrowed").alias("log_sum"), F.lit(True).alias("_log")))
    status = (F.when(F.col("_log").isNull(), "label_only").when(F.col("_label").isNull(), "log_only")
              .when(F.col("label_sum").eqNullSafe(F.col("log_sum")), "match").otherwise("differs"))
    return (labels.join(logged, ["uid", "month"], "full")
            .select("uid", "month", "label_sum", "log_sum", status.alias("status")))


def loan_label_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_labels(read_table(spark, root, "loan_totals"), read_table(spark, root, "credit_loans"))


def ingest_report(spark: SparkSession, counts: dict[str, dict[str, int]]) -> DataFrame:
    rows = [(t, s, int(counts.get(t, {}).get(s, 0))) for t in counts for s in ("good", "bad")]
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint")


def write_checked(checked: DataFrame, out_dir: str, name: str) -> dict[str, int]:
    """Write good rows to ``clean/<name>`` and bad rows with their reason to
    ``quarantine/<name>``; return the row count of each, read from the outputs."""
    spark = checked.sparkSession
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_dir}/clean/{name}")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine/{name}")
    return {"good": spark.read.parquet(f"{out_dir}/clean/{name}").count(),
            "bad": spark.read.parquet(f"{out_dir}/quarantine/{name}").count()}


def credit_ingest_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "credit-ingest")
    checked = validate_logs(load(spark, root))
    return ingest_report(spark, {n: write_checked(df, out_dir, n) for n, df in checked.items()})

