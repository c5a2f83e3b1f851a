"""The distance between two samples of a value, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import materialize


def distribution_gaps(rows: DataFrame, group: str, value: str, in_second: Column) -> DataFrame:
    """Per ``group``, the largest difference ``gap`` between the shares of two samples' rows that are
    at or below any ``value`` (the Kolmogorov-Smirnov distance).

    ``in_second`` tells the samples apart. Missing values count in neither. The gap is null where a
    sample has no values. Equal values are counted before they are shuffled, so a frequent value is
    one row. The counts are cut into ranges, and each range starts from the sums of those before it.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count_if(~in_second).alias("_a"), F.count_if(in_second).alias("_b")))
    ranges = materialize(counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()), "ranges")
    every = Window.partitionBy(group)
    before = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(group, "_range").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    starts = totals.select(group, "_range", *[e for c in ("_a", "_b") for e in (
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before"), F.sum(c).over(every).alias(f"{c}_all"))])
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select(group, "_range", F.sum("_a").over(within).alias("_a"), F.sum("_b").over(within).alias("_b"))
    share_a, share_b = (F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_all")) for c in ("_a", "_b"))
    return running.join(starts, [group, "_range"]).groupBy(group).agg(F.max(F.abs(share_a - share_b)).alias("gap"))
