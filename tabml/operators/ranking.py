"""Exact global ranks without a single-task sort, and what follows from them.

A global ``row_number`` over an unpartitioned window moves every row into one task.
:func:`global_rank` sorts by range instead: each task holds one range of the order, and a
small table with one row per task gives every task the number of rows before it.

Uses: exact-size seeded holdouts, stratified folds and dense vocabulary ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import seeded_hash
from tabml.session import materialize


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on ``on`` with NULL matching NULL; the right side's copies of
    the join columns are dropped."""
    alias = [f"_on{i}" for i in range(len(on))]
    r = right.select(*[F.col(c).alias(a) for c, a in zip(on, alias)], *[c for c in right.columns if c not in on])
    return left.join(r, [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(on, alias)]).drop(*alias)


def global_rank(df: DataFrame, order: Sequence[str], partition: Sequence[str] = (), name: str = "rank",
                unique: bool = False) -> DataFrame:
    """Add a 0-based rank by the columns ``order`` within each ``partition`` group.

    NULL is a group of its own and sorts first. Rows that tie take successive ranks; which
    of them comes first is open. Their places are stored before they are sorted, so copies of
    one row spread over many tasks and a task that runs again sees the same order.
    ``unique`` states that no rows tie, which saves that step.
    """
    part, by = list(partition), [*partition, *order]
    if not unique:
        df = materialize(df.withColumn("_tie", F.monotonically_increasing_id()), "ties")
        by.append("_tie")
    placed = materialize(df.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("_place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    before = Window.partitionBy(*part).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*part, "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    return (_join_null_safe(placed, starts, [*part, "_task"])
            .withColumn(name, F.col("_offset") + F.col("_place") - F.col("_first"))
            .drop("_tie", "_place", "_task", "_first", "_offset"))


def _cut(hashes: DataFrame, share: float) -> tuple[int, int] | None:
    """Where the first ``share`` of the rows ends in the order of ``_h``: all rows below the
    hash belong to it, and so many of those with it. None if it has no rows.

    Rows are counted by 16 bits of the hash at a time, each time only within the value where the
    cut lies, so at most 65,536 counts are looked at and one or two passes settle it."""
    left = None
    for shift in (48, 32, 16, 0):
        value = F.shiftright("_h", shift)
        counts = sorted(tuple(r) for r in hashes.groupBy(value).count().collect())
        if left is None:
            left = math.ceil(share * sum(n for _, n in counts) - 1e-9)
            if left <= 0:
                return None
        for found, n in counts:
            if left <= n:
                break
            left -= n
        if left == n and shift:  # the cut lies between two values
            return (found + 1 << shift) - 1, 0
        hashes = hashes.where(value == found)
    return found, left if left < n else 0


def holdout_split(df: DataFrame, keys: Sequence[str], seed: int, test_share: float = 0.25,
                  name: str = "in_test") -> DataFrame:
    """Seeded train/test split with exactly ``ceil(test_share * n)`` test rows.

    The rows with the smallest seeded hashes of their key form the test part, so membership is a
    function of the seed and the key values and does not change with partitioning or row order.
    The table is neither sorted nor stored, but read again for every pass. At most one hash
    straddles the cut. Only rows with that hash are ranked; which copies of a key join the test
    part is open.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, *keys))
    cut = _cut(hashed.select("_h"), test_share)
    if cut is None:
        return df.withColumn(name, F.lit(False))
    last, some = cut
    if not some:
        return hashed.withColumn(name, F.col("_h") <= last).select(*df.columns, name)
    ties = global_rank(hashed.where(F.col("_h") == last), keys, name="_r").withColumn(name, F.col("_r") < some)
    rest = hashed.where(F.col("_h") != last).withColumn(name, F.col("_h") < last)
    return rest.select(*df.columns, name).unionByName(ties.select(*df.columns, name))


def stratified_folds(df: DataFrame, keys: Sequence[str], label: str, folds: int, seed: int,
                     name: str = "fold") -> DataFrame:
    """Assign folds ``0..folds-1`` so that within each label the fold sizes differ by at most
    one. Rows of a label are ranked by a seeded hash of the key and dealt out in turn."""
    ranked = global_rank(df.withColumn("_h", seeded_hash(seed, *keys)), ["_h", *keys], [label], "_r")
    return ranked.withColumn(name, F.pmod("_r", F.lit(folds)).cast("int")).select(*df.columns, name)


def dense_ids(df: DataFrame, col: str, name: str = "id") -> DataFrame:
    """0-based dense ids of the distinct values of string column ``col``, in code
    point order. ``df`` must hold each value once."""
    return global_rank(df, [col], name=name, unique=True)
