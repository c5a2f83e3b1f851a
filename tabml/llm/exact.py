"""Exact deduplication that combines copies in three steps, so that no task gets them all.

Each task first merges its own copies. What is left meets in salted groups, a fixed number
for each text, and the winners of those meet once more. Every step groups by the whole
normalised text, not by its digest alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """Find equal texts; of each group the row with the largest id stays.

    Texts are equal when identical after lower-casing A-Z; a missing text is empty. Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Rows with the same id stay or go together. A row
    without an id stays only if no copy has one. Other columns are ignored. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), UPPER, LOWER).alias("norm"))
    rows = rows.withColumn("text_sha256", F.sha2("norm", 256))
    # Grouping merges a task's own copies before the shuffle; the salt then spreads the rest.
    salted = (rows.groupBy("text_sha256", "norm", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size")))
    winners = (salted.groupBy("text_sha256", "norm")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size")))
    # Rows find their group by digest. Should two texts ever share one, fail rather than mix them.
    groups = (winners.groupBy("text_sha256")
              .agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
              .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size"))
                          .otherwise(F.raise_error(F.lit("two texts share a digest")).cast("long"))))
    return (rows.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
