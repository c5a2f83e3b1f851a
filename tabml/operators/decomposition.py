"""Principal components keeping a share of the variance.

The covariance matrix is accumulated by MLlib across executors and decomposed
on the driver; it is d x d, so model-sized. Columns are centred on their means
without scaling. The fewest components whose cumulative variance share is
strictly above the threshold are kept, and each component's sign is fixed so its
largest-magnitude loading is positive. Scores are the centred rows projected on
the kept components, computed on the executors by the fitted MLlib model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PcaFit:
    shares: np.ndarray      # variance share of each kept component
    loadings: np.ndarray    # (k, d), unit rows, sign-normalised
    means: np.ndarray       # (d,)
    _model: object = None   # fitted MLlib model with all d components
    _signs: np.ndarray | None = None

    @property
    def k(self) -> int:
        return len(self.shares)

    def scores(self, df: DataFrame, vector: str, name: str = "scores") -> DataFrame:
        """Add ``name``: the centred rows of ``vector`` (an MLlib vector column)
        projected on the kept components, as ``array<double>``."""
        from pyspark.ml.functions import vector_to_array

        m = self._model.setInputCol(vector).setOutputCol("_pca")
        offset = self.means @ self.loadings.T  # the projected means, removed to centre
        signs, off = [float(x) for x in self._signs], [float(x) for x in offset]
        arr = F.slice(vector_to_array(F.col("_pca")), 1, self.k)
        sc = F.array(*[F.lit(s) for s in signs])
        oc = F.array(*[F.lit(o) for o in off])
        val = F.transform(arr, lambda v, i: v * F.element_at(sc, i + 1) - F.element_at(oc, i + 1))
        return m.transform(df).withColumn(name, val).drop("_pca")


def fit_pca(df: DataFrame, vector: str, variance: float = 0.9) -> PcaFit:
    """Fit on MLlib vector column ``vector`` and keep the fewest components whose
    cumulative variance share is strictly above ``variance``."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.stat import Summarizer

    d = len(df.select(vector).first()[0])
    model = PCA(k=d, inputCol=vector, outputCol="_pca").fit(df)
    shares_all = np.asarray(model.explainedVariance.toArray(), dtype=float)
    pc = np.asarray(model.pc.toArray(), dtype=float).T  # (d components, d features)
    total = shares_all.sum()
    shares_all = shares_all / total if total > 0 else shares_all
    cum = np.cumsum(shares_all)
    k = int(np.searchsorted(cum, variance, side="right") + 1)
    k = min(max(k, 1), d)
    comps = pc[:k]
    signs = np.sign(comps[np.arange(k), np.abs(comps).argmax(axis=1)])
    signs[signs == 0] = 1.0
    loadings = comps * signs[:, None]
    means = np.asarray(df.agg(Summarizer.mean(F.col(vector))).first()[0].toArray(), dtype=float)
    return PcaFit(shares_all[:k], loadings, means, model, signs)


def vector_of(cols: list[str]) -> Column:
    """An MLlib dense vector column from numeric columns."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))
