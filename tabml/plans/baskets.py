"""Grocery baskets: who buys from which aisle, purchase profiles and segments.

The order lines are joined to products (for the aisle) and to aisles first,
because both are dimension tables, and are counted per ``(order, aisle)`` before
the join to orders. That partial count shrinks the large side before the
shuffle on ``order_id``. The final count per ``(user, aisle)`` aggregates
partially on the map side, so a hot product or shopper costs one row per task.
Join strategies are left to the optimizer: adaptive execution broadcasts a
side only when its measured size is under the broadcast threshold, and falls
back to a sort-merge join with skew splitting otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tabml.operators.blocks import silhouette_values
from tabml.operators.cluster_count import compare_cluster_counts
from tabml.operators.clustering import cluster_profile, cluster_projection, distance_to_centre, kmeans
from tabml.operators.decomposition import fit_pca
from tabml.session import fresh_dir, materialize
from tabml.sources.tables import read_table

BASKET_TABLES = ["basket_lines", "shop_products", "basket_orders", "aisles"]
SEED = 4


def load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in BASKET_TABLES}


def order_aisle_counts(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Order lines per ``(order_id, aisle name)``."""
    return (lines.select("order_id", "product_id")
            .join(products.select("product_id", "aisle_id"), "product_id")
            .join(aisles.select("aisle_id", "aisle"), "aisle_id")
            .groupBy("order_id", "aisle").agg(F.count(F.lit(1)).alias("n")))


def user_aisle_counts(lines: DataFrame, products: DataFrame, orders: DataFrame,
                      aisles: DataFrame) -> DataFrame:
    """Joined order lines per ``(user_id, aisle name)``; only pairs with n > 0."""
    return (order_aisle_counts(lines, products, aisles).join(orders.select("order_id", "user_id"), "order_id")
            .groupBy("user_id", "aisle").agg(F.sum("n").cast("bigint").alias("n")))


def wide_counts(counts: DataFrame) -> tuple[DataFrame, list[str]]:
    """The users x aisles count matrix as one list of ``counts`` per user, 0 where they never bought.

    Columns are the aisle names that occur, sorted as strings. A user's list of
    entries is bounded by the number of aisles. The names travel to the driver,
    as a pivot's column list would.
    """
    names = [r[0] for r in counts.select("aisle").distinct().orderBy("aisle").collect()]
    if not names:
        return counts.select("user_id", F.array().cast("array<bigint>").alias("counts")), names
    places = counts.sparkSession.createDataFrame(list(enumerate(names)), "place int, aisle string")
    per_user = (counts.join(F.broadcast(places), "aisle").groupBy("user_id")
                .agg(F.collect_list(F.struct("place", F.col("n").cast("bigint").alias("n"))).alias("counts")))

    def spread_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bought, users = batch.column("counts"), batch.num_rows
            place, n = (np.asarray(x) for x in bought.flatten().flatten())
            wide = np.zeros((users, len(names)), np.int64)
            wide[np.repeat(np.arange(users), np.asarray(bought.value_lengths())), place] = n
            ends = pa.array(np.arange(users + 1, dtype=np.int32) * len(names))
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.ListArray.from_arrays(ends, wide.ravel())], ["user_id", "counts"])

    schema = StructType([per_user.schema["user_id"], StructField("counts", ArrayType(LongType()))])
    return per_user.mapInArrow(spread_out, schema), names


def wide_vectors(counts: DataFrame) -> tuple[DataFrame, list[str]]:
    """:func:`wide_counts` as vectors for the model fits."""
    from pyspark.ml.functions import array_to_vector

    wide, names = wide_counts(counts)
    return wide.select("user_id", array_to_vector(F.col("counts").cast("array<double>")).alias("counts")), names


def write_crosstab(wide: DataFrame, names: list[str], path: str) -> None:
    """Write the stored table ``wide`` with one column per aisle name."""
    # Names may differ in case alone, which only a case-sensitive session keeps apart.
    exact = wide.sparkSession.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    columns = [F.col("counts")[i].alias(name) for i, name in enumerate(names)]
    exact.read.parquet(*wide.inputFiles()).select("user_id", *columns).write.parquet(path)


def embedding(counts: DataFrame, variance: float = 0.9) -> DataFrame:
    """Principal-component scores of the centred user x aisle counts, keeping the
    fewest components that explain more than ``variance`` of the variance."""
    # The counts feed two passes (aisle names, then vectors); a checkpoint keeps
    # the three-table join from running twice.
    vectors, _ = wide_vectors(materialize(counts, "user-aisle-counts"))
    vectors = materialize(vectors, "user-aisle-vectors")
    fit = fit_pca(vectors, "counts", variance)
    return fit.scores(vectors, "counts").select("user_id", "scores")


def segments(profiles: DataFrame, k: int = 4, limit: int | None = 500, seed: int = SEED) -> tuple[DataFrame, object]:
    """k-means on the purchase profiles of the ``limit`` lowest user ids (all users
    when ``limit`` is None)."""
    chosen = profiles.orderBy("user_id").limit(limit) if limit is not None else profiles
    chosen = materialize(chosen, "segment-input")
    return kmeans(chosen, "scores", k, seed)


# --- jobs over a folder of tables --------------------------------------------------------

def _counts(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return user_aisle_counts(t["basket_lines"], t["shop_products"], t["basket_orders"], t["aisles"])


def user_aisle_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root)


def user_aisle_crosstab(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every shopper's purchases from every aisle, as a list in the order of the aisles' names.
    The same table with one column per aisle is written to ``out_dir``."""
    wide, names = wide_counts(materialize(_counts(spark, root), "user-aisle-counts"))
    wide = materialize(wide, "user-aisle-crosstab")
    write_crosstab(wide, names, out_dir or fresh_dir(spark, "crosstab"))
    return wide


def user_aisle_embedding(spark: SparkSession, root: str) -> DataFrame:
    return embedding(_counts(spark, root))


def customer_segments(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Four segments of the 500 lowest-id shoppers. Writes the silhouette, the
    cluster sizes with the first six centre coordinates, and each shopper's
    components 1 and 20 to ``report_dir``."""
    profiles = user_aisle_embedding(spark, root)
    clustered, _ = segments(profiles, 4, 500)
    clustered = materialize(clustered, "segments")
    report_dir = report_dir or fresh_dir(spark, "customer-segments")
    s = silhouette_values(clustered, clustered, "user_id", "cluster", "scores")
    s.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("rows")) \
        .write.parquet(f"{report_dir}/silhouette")
    cluster_profile(clustered, "cluster", "scores").write.parquet(f"{report_dir}/profile")
    cluster_projection(clustered, "user_id", "scores", "cluster").write \
        .parquet(f"{report_dir}/projection")
    return clustered.select("user_id", "cluster")


def customer_segments_all(spark: SparkSession, root: str) -> DataFrame:
    """Four segments over every shopper, with the distance to the segment mean."""
    profiles = user_aisle_embedding(spark, root)
    clustered, centres = segments(profiles, 4, None)
    return clustered.select("user_id", "cluster",
                            distance_to_centre(F.col("scores"), F.col("cluster"), centres).alias("dist"))


def customer_segment_count(spark: SparkSession, root: str) -> DataFrame:
    """How well the purchase profiles of all shoppers split into one to ten segments."""
    return compare_cluster_counts(materialize(user_aisle_embedding(spark, root), "profiles"), "user_id", "scores")


def check_references(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each basket table with ``reason``: NULL for a good row, else why it is bad.

    Order lines must point to an existing order and product, products to an
    existing aisle; orders and aisles are bad only without their key."""
    orders = t["basket_orders"].where(F.col("order_id").isNotNull()).select("order_id").distinct() \
        .withColumn("_has_order", F.lit(True))
    products = t["shop_products"].where(F.col("product_id").isNotNull()).select("product_id").distinct() \
        .withColumn("_has_product", F.lit(True))
    aisles = t["aisles"].where(F.col("aisle_id").isNotNull()).select("aisle_id").distinct() \
        .withColumn("_has_aisle", F.lit(True))
    lines = (t["basket_lines"].join(orders, "order_id", "left").join(products, "product_id", "left")
             .withColumn("reason", F.when(F.col("_has_order").isNull(), F.lit("unknown order_id"))
                         .when(F.col("_has_product").isNull(), F.lit("unknown product_id")))
             .select(*t["basket_lines"].columns, "reason"))
    prods = (t["shop_products"].join(aisles, "aisle_id", "left")
             .withColumn("reason", F.when(F.col("product_id").isNull(), F.lit("null product_id"))
                         .when(F.col("_has_aisle").isNull(), F.lit("unknown aisle_id")))
             .select(*t["shop_products"].columns, "reason"))
    return {
        "basket_lines": lines,
        "basket_orders": t["basket_orders"].withColumn(
            "reason", F.when(F.col("order_id").isNull(), F.lit("null order_id"))),
        "shop_products": prods,
        "aisles": t["aisles"].withColumn("reason", F.when(F.col("aisle_id").isNull(), F.lit("null aisle_id"))),
    }


def basket_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed load with reference checks; good rows to ``clean/``, orphans with a
    reason to ``quarantine/``; returns the counts per table and status."""
    from tabml.plans.credit import ingest_report, write_checked

    out_dir = out_dir or fresh_dir(spark, "basket-ingest")
    checked = check_references(load(spark, root))
    return ingest_report(spark, {n: write_checked(df, out_dir, n) for n, df in checked.items()})
