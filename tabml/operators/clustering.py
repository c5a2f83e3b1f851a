"""Euclidean k-means and cluster descriptions.

Centres are seeded by MLlib's k-means|| and refined by Lloyd steps run as
Spark aggregations until no row changes cluster, so every row is at least as
close to its own cluster's mean as to any other mean. Each step is one pass
over the rows; only the k centres travel to the driver. Clusters are numbered
by the ascending lexicographic order of their means.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import squared_distance


def _centre_lit(c) -> Column:
    return F.array(*[F.lit(float(v)) for v in c])


def nearest_centre(vec: Column, centres: np.ndarray) -> Column:
    """0-based index of the nearest centre; ties go to the smallest index."""
    d = F.array(*[squared_distance(vec, _centre_lit(c)) for c in centres])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _means(df: DataFrame, vector: str, cluster: str, old: np.ndarray) -> tuple[np.ndarray, dict]:
    """Mean vector and size of every non-empty cluster; empty ones keep ``old``."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    rows = (df.groupBy(cluster).agg(Summarizer.mean(array_to_vector(F.col(vector))).alias("m"),
                                    F.count(F.lit(1)).alias("n")).collect())
    out = old.copy()
    for r in rows:
        out[r[cluster]] = r["m"].toArray()
    return out, {r[cluster]: r["n"] for r in rows}


def kmeans(df: DataFrame, vector: str, k: int = 4, seed: int = 1, max_iter: int = 300,
           cluster: str = "cluster") -> tuple[DataFrame, np.ndarray]:
    """Cluster rows of ``array<double>`` column ``vector`` into ``k`` groups.

    Returns the rows with ``cluster`` (0..k-1) and the centres, row ``i`` being
    the mean of cluster ``i``. An empty cluster is re-seeded at the row farthest
    from its centre, so all ``k`` clusters are used when there are at least ``k``
    distinct vectors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    base = df.where(F.col(vector).isNotNull())
    seeded = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_v").fit(
        base.select(array_to_vector(F.col(vector)).alias("_v")))
    centres = np.array([c for c in seeded.clusterCenters()], dtype=float)
    if len(centres) < k:
        centres = np.vstack([centres, np.repeat(centres[:1], k - len(centres), axis=0)])
    vec = F.col(vector)
    for _ in range(max_iter):
        assigned = base.withColumn(cluster, nearest_centre(vec, centres))
        means, sizes = _means(assigned, vector, cluster, centres)
        missing = [i for i in range(k) if sizes.get(i, 0) == 0]
        if missing:
            far = (assigned.withColumn("_d", _dist_to(vec, F.col(cluster), means))
                   .orderBy(F.col("_d").desc()).limit(len(missing)).collect())
            if not far or far[0]["_d"] == 0:
                centres = means
                break
            for i, r in zip(missing, far):
                means[i] = np.asarray(r[vector], dtype=float)
            centres = means
            continue
        moved = assigned.where(nearest_centre(vec, means) != F.col(cluster)).limit(1).count()
        centres = means
        if moved == 0:
            break
    else:
        raise RuntimeError(f"k-means has not converged after {max_iter} steps")
    centres = centres[sorted(range(k), key=lambda i: tuple(centres[i]))]
    return base.withColumn(cluster, nearest_centre(vec, centres)), centres


def _dist_to(vec: Column, idx: Column, centres: np.ndarray) -> Column:
    arr = F.array(*[_centre_lit(c) for c in centres])
    return F.sqrt(squared_distance(vec, F.element_at(arr, idx + 1)))


def distance_to_centre(vec: Column, cluster: Column, centres: np.ndarray) -> Column:
    """Euclidean distance from ``vec`` to the centre of its ``cluster``."""
    return _dist_to(vec, cluster, centres)


def cluster_profile(df: DataFrame, cluster: str, vector: str, dims: int = 6) -> DataFrame:
    """Per cluster and dimension ``d < dims``: cluster size, mean of component ``d``
    and the radar-axis angle ``2 pi d / dims``. Rows with a NULL cluster are left out."""
    rows = (df.where(F.col(cluster).isNotNull())
            .select(F.col(cluster).cast("int").alias("cluster"),
                    F.explode(F.sequence(F.lit(0), F.lit(dims - 1))).alias("d"), F.col(vector).alias("v")))
    return (rows.groupBy("cluster", "d")
            .agg(F.count(F.lit(1)).alias("size"),
                 F.avg(F.try_element_at(F.col("v"), F.col("d") + 1).cast("double")).alias("centre"))
            .withColumn("angle", F.lit(2 * np.pi) * F.col("d") / F.lit(float(dims)))
            .select("cluster", F.col("d").cast("int").alias("d"), "size", "centre", "angle"))


def cluster_projection(df: DataFrame, key: str, vector: str, cluster: str, a: int = 1, b: int = 20) -> DataFrame:
    """Components ``a`` and ``b`` (zero-based) of each row with its cluster; a
    shorter vector gives NULL for the missing component."""
    return df.select(key, F.try_element_at(F.col(vector), F.lit(a + 1)).cast("double").alias("comp_a"),
                     F.try_element_at(F.col(vector), F.lit(b + 1)).cast("double").alias("comp_b"),
                     F.col(cluster).cast("int").alias("cluster"))
