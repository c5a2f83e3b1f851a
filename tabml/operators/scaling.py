"""Fitted column scalers. Fitting is one aggregation pass; the statistics are a
handful of numbers per column and are applied as literal expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StandardStats:
    """Mean and population deviation per column; a zero deviation is stored as 1."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def scale(self, c: str, expr: Column | None = None) -> Column:
        i = self.columns.index(c)
        e = F.col(c) if expr is None else expr
        return (e.cast("double") - F.lit(self.means[i])) / F.lit(self.stds[i])

    def unscale(self, c: str, expr: Column) -> Column:
        i = self.columns.index(c)
        return expr * F.lit(self.stds[i]) + F.lit(self.means[i])

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        cols = list(columns or self.columns)
        return df.withColumns({c: self.scale(c) for c in cols})

    def as_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.means, self.stds))


def fit_standard(df: DataFrame, columns: Sequence[str]) -> StandardStats:
    """Mean and population standard deviation of each column (NULLs skipped).

    A deviation of 0 (a constant column) or of an empty column counts as 1, so
    the standardised column is 0 everywhere instead of undefined.
    """
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols)))
    stds = tuple(float(row[f"s{i}"]) if row[f"s{i}"] not in (None, 0.0) else 1.0
                 for i in range(len(cols)))
    return StandardStats(tuple(cols), means, stds)


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rescale each column onto [0, 1] by its minimum and maximum; a constant
    column maps to 0. The extremes are found in one aggregation pass."""
    cols = list(columns)
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        x = F.col(c).cast("double")
        if lo is None or hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)
