"""Aisles that shoppers have never bought from, but that go with what they do buy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.plans.baskets import user_aisle_counts_job, wide_counts
from tabml.session import materialize


def _counts(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("counts").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(float)


def similarities(wide: DataFrame, n: int) -> np.ndarray:
    """Cosine of every two of the ``n`` columns of ``counts``, over all rows.

    Tasks multiply their rows' matrix by itself and hand on sums, one row per column, so that no
    pairs are formed. The result has the square of the number of aisles."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            if batch.num_rows:
                x = _counts(batch)
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"a": pa.array(np.repeat(np.arange(n), n), pa.int32()),
                                          "b": pa.array(np.tile(np.arange(n), n), pa.int32()), "dot": total.ravel()})

    sums = wide.select("counts").mapInArrow(products, "a int, b int, dot double").groupBy("a", "b").agg(F.sum("dot").alias("dot"))
    dots = np.zeros((n, n))
    table = sums.toArrow()
    dots[table["a"].to_numpy(), table["b"].to_numpy()] = table["dot"].to_numpy()
    length = np.sqrt(np.diag(dots))
    return dots / np.outer(length, length)


def recommend(counts: DataFrame, places: int = 5) -> DataFrame:
    """The ``places`` best new aisles of every shopper of ``(user_id, aisle, n)``, best first.

    An aisle scores the mean similarity to the aisles bought from, weighted by purchases and rounded to
    nine decimals. Ties go to the name that comes first. Aisles that score 0 are left out, so a shopper
    may have fewer places or none. An empty table gives an empty result."""
    schema = "user_id long, place int, aisle string, score double"
    wide, names = wide_counts(materialize(counts, "user-aisle-counts"))
    if not names:
        return counts.sparkSession.createDataFrame([], schema)
    wide = materialize(wide, "user-aisle-lists")
    shared = counts.sparkSession.sparkContext.broadcast((similarities(wide, len(names)), np.array(names, object)))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        similar, aisles = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _counts(batch)
            score = np.round(x @ similar / x.sum(1, keepdims=True), 9)
            score[x > 0] = 0
            order = np.argsort(-score, axis=1, kind="stable")[:, :places]  # columns are in order of their names
            row, place = np.nonzero(np.take_along_axis(score, order, axis=1) > 0)
            aisle = order[row, place]
            yield pa.RecordBatch.from_pydict({
                "user_id": batch.column("user_id").take(pa.array(row)), "place": pa.array(place + 1, pa.int32()),
                "aisle": pa.array(aisles[aisle], pa.string()), "score": score[row, aisle]})

    return wide.select("user_id", "counts").mapInArrow(best, schema)


def aisle_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five aisles for every shopper that they have never bought from."""
    return recommend(user_aisle_counts_job(spark, root))
