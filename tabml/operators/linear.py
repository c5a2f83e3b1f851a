"""Linear models on standardised data.

Squared-loss models need only the first and second moments of the standardised
features and target. Executors compute those sums in one aggregation pass; the
driver then solves a d x d system, which is model-sized. The gradient-descent
model iterates on the same moments, so each step uses the exact full-data
gradient without another pass over the rows. Logistic regression has no
closed form and is fitted by MLlib's distributed L-BFGS.

A fitted model, together with the scalers of its features and target, is saved
as a small Parquet table and reloaded for scoring without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.scaling import StandardStats


@dataclass(frozen=True)
class Moments:
    n: int
    sx: np.ndarray   # sum of x, shape (d,)
    sxx: np.ndarray  # sum of x x^T, shape (d, d)
    sy: float
    sxy: np.ndarray  # sum of x y, shape (d,)


def moments(df: DataFrame, xs: Sequence[Column], y: Column) -> Moments:
    """First and second moments of feature expressions ``xs`` and target ``y``
    in one aggregation (rows with a NULL feature or target are skipped)."""
    d = len(xs)
    base = df.select(*[x.cast("double").alias(f"x{i}") for i, x in enumerate(xs)],
                     y.cast("double").alias("y")).na.drop()
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")]
    aggs += [F.sum(f"x{i}").alias(f"sx{i}") for i in range(d)]
    aggs += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"sxy{i}") for i in range(d)]
    aggs += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"sxx{i}_{j}")
             for i in range(d) for j in range(i, d)]
    r = base.agg(*aggs).first()
    n = int(r["n"])
    sx = np.array([r[f"sx{i}"] or 0.0 for i in range(d)])
    sxy = np.array([r[f"sxy{i}"] or 0.0 for i in range(d)])
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"] or 0.0
    return Moments(n, sx, sxx, float(r["sy"] or 0.0), sxy)


def solve_ridge(m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise sum (y - x.w - b)^2 + alpha * |w|^2 with b unpenalised."""
    xbar, ybar = m.sx / m.n, m.sy / m.n
    cxx = m.sxx - m.n * np.outer(xbar, xbar)
    cxy = m.sxy - m.n * xbar * ybar
    w = np.linalg.solve(cxx + alpha * np.eye(len(xbar)), cxy)
    return w, float(ybar - xbar @ w)


def gradient_descent(m: Moments, alpha: float, tol: float = 1e-12,
                     max_iter: int = 1_000_000) -> tuple[np.ndarray, float, int]:
    """Minimise (1/n) sum 1/2 (y - x.w - b)^2 + alpha/2 |w|^2 by full-batch
    gradient descent with step 1/L, L the largest curvature. Returns the weights,
    the intercept and the number of steps taken."""
    d = len(m.sx)
    h = np.zeros((d + 1, d + 1))
    h[:d, :d] = m.sxx / m.n + alpha * np.eye(d)
    h[:d, d] = h[d, :d] = m.sx / m.n
    h[d, d] = 1.0
    g0 = np.concatenate([m.sxy / m.n, [m.sy / m.n]])
    step = 1.0 / float(np.linalg.eigvalsh(h).max())
    theta = np.zeros(d + 1)
    for it in range(1, max_iter + 1):
        grad = h @ theta - g0
        if np.linalg.norm(grad) < tol:
            return theta[:d], float(theta[d]), it
        theta = theta - step * grad
    raise RuntimeError(f"gradient descent has not converged after {max_iter} steps")


@dataclass(frozen=True)
class LinearModel:
    """A linear model with the scalers of its features (and target).

    ``kind`` is ``regression`` (prediction mapped back to target units) or
    ``logistic`` (probability of the positive class).
    """

    kind: str
    features: tuple[str, ...]
    x_means: tuple[float, ...]
    x_stds: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    y_mean: float = 0.0
    y_std: float = 1.0

    @property
    def x_stats(self) -> StandardStats:
        return StandardStats(self.features, self.x_means, self.x_stds)

    def margin(self) -> Column:
        s = self.x_stats
        z = F.lit(self.intercept)
        for c, w in zip(self.features, self.weights):
            z = z + F.lit(float(w)) * s.scale(c)
        return z

    def predict(self) -> Column:
        """Prediction in target units, or the positive-class probability."""
        if self.kind == "logistic":
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))
        return self.margin() * F.lit(self.y_std) + F.lit(self.y_mean)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(c, "feature", float(m), float(s), float(w))
                for c, m, s, w in zip(self.features, self.x_means, self.x_stds, self.weights)]
        rows += [("intercept", "intercept", 0.0, 1.0, float(self.intercept)),
                 (self.kind, "target", float(self.y_mean), float(self.y_std), 0.0)]
        (spark.createDataFrame(rows, "name string, role string, mean double, std double, weight double")
         .withColumn("pos", F.monotonically_increasing_id())
         .coalesce(1).write.parquet(path))

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        rows = spark.read.parquet(path).orderBy("pos").collect()
        feats = [r for r in rows if r["role"] == "feature"]
        icpt = next(r for r in rows if r["role"] == "intercept")
        tgt = next(r for r in rows if r["role"] == "target")
        return LinearModel(tgt["name"], tuple(r["name"] for r in feats),
                           tuple(r["mean"] for r in feats), tuple(r["std"] for r in feats),
                           tuple(r["weight"] for r in feats), icpt["weight"], tgt["mean"], tgt["std"])

    def weight_rows(self) -> list[tuple[str, float]]:
        return [*zip(self.features, map(float, self.weights)), ("intercept", float(self.intercept))]


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, x_stats: StandardStats,
              y_stats: StandardStats, alpha: float) -> LinearModel:
    """Ridge (``alpha = 0``: least squares) on standardised features and target."""
    m = moments(df, [x_stats.scale(c) for c in features], y_stats.scale(label))
    w, b = solve_ridge(m, alpha)
    return LinearModel("regression", tuple(features), x_stats.means, x_stats.stds, tuple(w), b,
                       y_stats.means[0], y_stats.stds[0])


def fit_gradient(df: DataFrame, features: Sequence[str], label: str, x_stats: StandardStats,
                 y_stats: StandardStats, alpha: float) -> LinearModel:
    """Penalised squared loss, mean-scaled, minimised by gradient descent."""
    m = moments(df, [x_stats.scale(c) for c in features], y_stats.scale(label))
    w, b, _ = gradient_descent(m, alpha)
    return LinearModel("regression", tuple(features), x_stats.means, x_stats.stds, tuple(w), b,
                       y_stats.means[0], y_stats.stds[0])


def fit_logistic(df: DataFrame, features: Sequence[str], positive: Column, x_stats: StandardStats,
                 c: float = 1.0) -> LinearModel:
    """Binary logistic regression minimising ``c * sum log-loss + 1/2 |w|^2`` with
    an unpenalised intercept, on standardised features.

    MLlib minimises the mean log-loss plus ``regParam / 2 * |w|^2``, so
    ``regParam = 1 / (c * n)`` gives the same optimum.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    data = df.select(*[x_stats.scale(f).alias(f) for f in features],
                     positive.cast("double").alias("label")).na.drop()
    n = data.count()
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(data)
    lr = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, tol=1e-12, maxIter=1000, family="binomial")
    fitted = lr.fit(vec)
    if fitted.summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError(f"the logistic fit has not converged after {lr.getMaxIter()} steps")
    return LinearModel("logistic", tuple(features), x_stats.means, x_stats.stds,
                       tuple(float(v) for v in fitted.coefficients), float(fitted.intercept))
