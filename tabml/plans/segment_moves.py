"""Do shoppers stay in their segment? Segments are found on the earlier half of every shopper's
orders and saved. The later half is then placed among the saved segments, without a new fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.cluster_count import cluster_chain, draw_rows, matrices
from tabml.operators.decomposition import fit_pca
from tabml.operators.nearby import squares
from tabml.operators.ranking import global_rank
from tabml.plans.baskets import load, order_aisle_counts, wide_vectors
from tabml.session import fresh_dir, materialize

MODEL = "aisles array<string>, means array<double>, components array<array<double>>, centres array<array<double>>"
MOVES = "user_id bigint, before int, after int, shift double"


@dataclass(frozen=True)
class PurchaseSegments:
    """Purchase profiles (aisle means and principal components) with the segment centres among them."""

    aisles: list[str]
    means: np.ndarray       # per aisle
    components: np.ndarray  # one row per component, one column per aisle
    centres: np.ndarray     # one row per segment, one column per component

    def save(self, spark: SparkSession, path: str) -> None:
        """Write everything as one row, so that no part can be stored without the others."""
        row = (self.aisles, self.means.tolist(), self.components.tolist(), self.centres.tolist())
        spark.createDataFrame([row], MODEL).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> PurchaseSegments:
        aisles, *arrays = spark.read.parquet(path).first()
        return PurchaseSegments(aisles, *map(np.array, arrays))

    def profiles(self, counts: DataFrame) -> DataFrame:
        """``(user_id, scores)`` from purchases ``n`` by ``user_id`` and ``aisle``.

        Purchases from other aisles than the model's don't count."""
        loadings = counts.sparkSession.createDataFrame(
            list(zip(self.aisles, self.components.T.tolist())), "aisle string, loadings array<double>")
        centring = self.components @ self.means
        scores = [F.coalesce(F.sum(F.col("n") * F.col("loadings")[i]), F.lit(0.0)) - F.lit(float(c))
                  for i, c in enumerate(centring)]
        return counts.join(loadings, "aisle", "left").groupBy("user_id").agg(F.array(*scores).alias("scores"))


def halve_orders(counts: DataFrame) -> DataFrame:
    """Mark each shopper's ``early`` orders: the first half by ``order_number``, then ``order_id``,
    with the middle one. Adds the shopper's number of ``orders``; those with a single one are left out."""
    orders = materialize(counts.select("user_id", "order_number", "order_id").distinct(), "shopper-orders")
    ranked = global_rank(orders, ["order_number", "order_id"], ["user_id"], "place", unique=True)
    sizes = orders.groupBy("user_id").agg(F.count("*").alias("orders")).where("orders > 1")
    halves = ranked.join(sizes, "user_id").select("order_id", "orders", (F.col("place") * 2 < F.col("orders")).alias("early"))
    return counts.join(halves, "order_id")


def fit_segments(early: DataFrame, k: int = 4, variance: float = 0.9) -> PurchaseSegments:
    """Profiles and ``k`` segments from purchases ``n`` by ``user_id`` and ``aisle``; there are fewer
    segments if there are fewer different profiles."""
    vectors, aisles = wide_vectors(early)
    vectors = materialize(vectors, "early-vectors")
    fit = fit_pca(vectors, "counts", variance)
    unplaced = PurchaseSegments(aisles, fit.means, fit.loadings, np.empty((0, fit.k)))
    profiles = materialize(unplaced.profiles(early), "early-profiles")
    chain = cluster_chain(profiles, "scores", draw_rows(profiles, "user_id", "scores"), k)
    return PurchaseSegments(aisles, fit.means, fit.loadings, chain[-1].centres)


def segment_moves(counts: DataFrame, model_path: str, k: int = 4) -> DataFrame:
    """Each shopper's segment ``before`` and ``after``, and how far the profile moved in between.

    ``counts`` holds purchases ``n`` by ``user_id``, ``order_id``, ``order_number`` and ``aisle``. The
    segments are saved at ``model_path``. Later purchases are scaled to the earlier number of orders,
    and never affect ``before``. Without shoppers of two orders or more there is no model and no row.
    """
    halves = materialize(halve_orders(counts), "order-halves")
    early = materialize(halves.where("early").groupBy("user_id", "aisle").agg(F.sum("n").alias("n")), "early-counts")
    if early.isEmpty():
        return counts.sparkSession.createDataFrame([], MOVES)
    fit_segments(early, k).save(counts.sparkSession, model_path)
    saved = PurchaseSegments.load(counts.sparkSession, model_path)
    early_orders = F.ceil(F.col("orders") / 2)
    late = (halves.where("not early").groupBy("user_id", "aisle", "orders").agg(F.sum("n").alias("n"))
            .select("user_id", "aisle", (F.col("n") * early_orders / (F.col("orders") - early_orders)).alias("n")))
    both = saved.profiles(early).join(saved.profiles(late).withColumnRenamed("scores", "later"), "user_id")
    return both.select("user_id", "scores", "later").mapInArrow(partial(_place, saved.centres), MOVES)


def _place(centres: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest segment of both profiles, the smaller number on ties, and the distance between them."""
    for batch in batches:
        if batch.num_rows:
            early, late = (next(matrices([batch.select([c])])) for c in ("scores", "later"))
            before, after = (squares(x, centres).argmin(1).astype(np.int32) for x in (early, late))
            yield pa.RecordBatch.from_pydict({"user_id": batch.column("user_id"), "before": before, "after": after,
                                              "shift": np.sqrt(((early - late) ** 2).sum(1))})


def segment_sizes(moves: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every segment's centre with its shoppers before and after, the largest first."""
    table = moves.sparkSession.createDataFrame(list(enumerate(centres.tolist())), "segment int, centre array<double>")
    stays = F.array(F.struct(F.col("before").alias("segment"), F.lit(1).alias("before"), F.lit(0).alias("after")),
                    F.struct(F.col("after").alias("segment"), F.lit(0).alias("before"), F.lit(1).alias("after")))
    sizes = moves.select(F.inline(stays)).groupBy("segment").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return table.join(sizes, "segment", "left").na.fill(0, ["before", "after"]).orderBy(F.desc("before"), "segment")


def customer_segment_moves(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Segment all shoppers on their earlier orders and see where their later orders put them. The
    model goes to ``model`` below ``out_dir``, the size of every segment to ``sizes``."""
    out_dir = out_dir or fresh_dir(spark, "segment-moves")
    t = load(spark, root)
    counts = (order_aisle_counts(t["basket_lines"], t["shop_products"], t["aisles"])
              .join(t["basket_orders"].select("order_id", "user_id", "order_number"), "order_id"))
    moves = materialize(segment_moves(materialize(counts, "order-aisles"), f"{out_dir}/model"), "segment-moves")
    if not moves.isEmpty():
        centres = PurchaseSegments.load(spark, f"{out_dir}/model").centres
        segment_sizes(moves, centres).coalesce(1).write.parquet(f"{out_dir}/sizes")
    return moves
