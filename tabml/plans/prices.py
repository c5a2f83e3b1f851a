"""Price regression: least squares, gradient descent and ridge on standardised
order-line numbers, compared by holdout error.

Each fit is two passes over the rows: one for the scalers and one for the
moments of the standardised data. The driver solves the 4 x 4 system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.linear import LinearModel, fit_gradient, fit_ridge
from tabml.operators.ranking import holdout_split
from tabml.operators.scaling import fit_standard
from tabml.session import fresh_dir, materialize
from tabml.sources.tables import read_table

FEATURES = ["l_extendedprice", "l_discount", "l_tax", "l_quantity"]
SEED = 506
RIDGE_ALPHA = 1.0
GRADIENT_ALPHA = 1e-4


def regression_rows(lineitem: DataFrame) -> DataFrame:
    """Order lines with all four numbers present; the target is the net amount
    in thousands: extendedprice * (1 - discount) * (1 + tax) / 1000."""
    rows = lineitem.where(F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull()
                          & F.col("l_tax").isNotNull() & F.col("l_quantity").isNotNull())
    label = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax")) / 1000
    return rows.select("l_orderkey", "l_linenumber", *FEATURES, label.alias("label"))


def price_table(lineitem: DataFrame) -> DataFrame:
    r = regression_rows(lineitem)
    return r.select("l_orderkey", "l_linenumber", F.array(*FEATURES).alias("features"), "label")


def _weights(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(model.weight_rows(), "name string, weight double")


def _fit_all(spark: SparkSession, root: str, how) -> DataFrame:
    rows = regression_rows(read_table(spark, root, "lineitem"))
    model = how(rows, FEATURES, "label", fit_standard(rows, FEATURES), fit_standard(rows, ["label"]))
    return _weights(spark, model)


# --- jobs over a folder of tables --------------------------------------------------------

def price_regression_table(spark: SparkSession, root: str) -> DataFrame:
    return price_table(read_table(spark, root, "lineitem"))


def linear_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    return _fit_all(spark, root, lambda d, f, y, xs, ys: fit_ridge(d, f, y, xs, ys, 0.0))


def ridge_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    return _fit_all(spark, root, lambda d, f, y, xs, ys: fit_ridge(d, f, y, xs, ys, RIDGE_ALPHA))


def gradient_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    return _fit_all(spark, root, lambda d, f, y, xs, ys: fit_gradient(d, f, y, xs, ys, GRADIENT_ALPHA))


def regression_comparison(spark: SparkSession, root: str, seed: int = SEED,
                          model_dir: str | None = None) -> DataFrame:
    """Holdout MSE in label units of the three regressors fitted on one seeded
    75% split. The least-squares model is saved with its scalers and the
    holdout is scored by the reloaded copy."""
    rows = regression_rows(read_table(spark, root, "lineitem"))
    keyed = rows.withColumn("_k", F.xxhash64(*rows.columns))
    split = materialize(holdout_split(keyed, ["_k"], seed), "price-split")
    train, test = split.where(~F.col("in_test")), split.where(F.col("in_test"))
    xs, ys = fit_standard(train, FEATURES), fit_standard(train, ["label"])
    linear = fit_ridge(train, FEATURES, "label", xs, ys, 0.0)
    model_dir = model_dir or fresh_dir(spark, "price-model")
    linear.save(spark, model_dir)
    models = {"linear": LinearModel.load(spark, model_dir),
              "gradient": fit_gradient(train, FEATURES, "label", xs, ys, GRADIENT_ALPHA),
              "ridge": fit_ridge(train, FEATURES, "label", xs, ys, RIDGE_ALPHA)}
    errs = test.agg(*[F.avg(F.pow(m.predict() - F.col("label"), 2)).alias(n) for n, m in models.items()]).first()
    return spark.createDataFrame([(n, float(errs[n] or 0.0)) for n in models], "model string, mse double")
