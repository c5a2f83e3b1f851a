"""Cluster diagnostics over a labelled vector table: silhouette (exact and
sampled), per-cluster profile and a two-component projection.

The embedding's ``label`` is taken as the cluster of each vector; rows with a
NULL label belong to no cluster and are left out of the silhouette.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import seeded_hash
from tabml.operators.blocks import silhouette_values
from tabml.operators.clustering import cluster_profile, cluster_projection
from tabml.sources.tables import read_table

SEED = 7


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings").withColumn("embedding", F.col("embedding").cast("array<double>"))


def silhouette(df: DataFrame, key: str, cluster: str, vector: str) -> DataFrame:
    """Exact mean silhouette under Euclidean distance, and the row count."""
    rows = df.where(F.col(cluster).isNotNull() & F.col(vector).isNotNull())
    s = silhouette_values(rows, rows, key, cluster, vector)
    n_clusters = rows.select(cluster).distinct().count()
    mean = F.avg("s") if n_clusters >= 2 else F.lit(None).cast("double")
    return s.agg(mean.alias("silhouette"), F.count(F.lit(1)).alias("rows"))


def silhouette_sampled(df: DataFrame, key: str, cluster: str, vector: str, sample: int = 2000,
                       seed: int = SEED) -> DataFrame:
    """Silhouette of a seeded sample of ``min(n, sample)`` rows, each scored
    against all rows; equal to the exact value when ``n <= sample``."""
    rows = df.where(F.col(cluster).isNotNull() & F.col(vector).isNotNull())
    # The rows with the smallest seeded hash: a top-k, taken per task and merged,
    # so no step ranks the whole table.
    chosen = (rows.withColumn("_h", seeded_hash(seed, key)).orderBy("_h", key).limit(sample).drop("_h"))
    s = silhouette_values(chosen, rows, key, cluster, vector)
    n_clusters = rows.select(cluster).distinct().count()
    mean = F.avg("s") if n_clusters >= 2 else F.lit(None).cast("double")
    return s.agg(mean.alias("silhouette"), F.count(F.lit(1)).alias("sampled_rows"))


def segment_silhouette(spark: SparkSession, root: str) -> DataFrame:
    return silhouette(points(spark, root), "vec_id", "label", "embedding")


def segment_silhouette_sampled(spark: SparkSession, root: str) -> DataFrame:
    return silhouette_sampled(points(spark, root), "vec_id", "label", "embedding")


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    return cluster_profile(points(spark, root), "label", "embedding", 6)


def segment_projection(spark: SparkSession, root: str) -> DataFrame:
    return cluster_projection(points(spark, root), "vec_id", "embedding", "label", 1, 20)
