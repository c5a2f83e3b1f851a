"""Blocked all-pairs work: exact nearest neighbours and silhouette distances.

Exact neighbour search and exact silhouette compare every query row with every
reference row. Rather than a cross join, both sides are cut into random blocks
of about ``block_rows`` rows. Query rows are copied once per reference block
and reference rows once per query block, and the two are cogrouped on
``(group, query block, reference block)``. Each task therefore holds two
bounded blocks and computes their distance matrix with NumPy. Only per-block
summaries leave the task: the k best candidates per query row, or per-cluster
distance sums. These are merged with ordinary aggregations.

``group`` limits comparisons to rows of the same group (a map cell for the
approximate search); the block counts are sized per group from a table of group
counts, one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.nearby import closest

BLOCK_ROWS = 1024
SEARCH_ROWS = 32_768  # a search compares few of the pairs in a block
_BLOCK_VALUES = 1 << 21
_CANCELLED = 1e-6  # squared distance, relative to the vectors' own lengths, that rounding may blur


def _block(blocks):
    """A block 0..blocks-1 by the row's draw. A draw, unlike a hash of the
    key, keeps block sizes near their mean even when one key or one group of
    identical rows holds a large share of the table. Results do not depend on
    which block a row lands in."""
    return F.least(F.floor(F.col("_u") * blocks), blocks - 1).cast("int")


def _blocked(query: DataFrame, ref: DataFrame, qid: str, rid: str, block_rows: int,
             group: str | None) -> tuple[DataFrame, DataFrame]:
    # Rows draw before any shuffle: a task that reads a stored table again draws the same.
    own = F.lit(0) if group is None else F.col(group)
    query = query.withColumns({"_g": own, "_u": F.rand(1)})
    ref = ref.withColumns({"_g": own, "_u": F.rand(2)})
    qn = query.groupBy("_g").agg(F.count(F.lit(1)).alias("_qn"))
    rn = ref.groupBy("_g").agg(F.count(F.lit(1)).alias("_rn"))
    sizes = (qn.join(rn, "_g")
             .select("_g", F.ceil(F.col("_qn") / block_rows).cast("int").alias("_nqb"),
                     F.ceil(F.col("_rn") / block_rows).cast("int").alias("_nrb")))
    # Without a group column this is a single row and is broadcast. With groups it
    # has one row per group, so adaptive execution picks the join by its size.
    if group is None:
        sizes = F.broadcast(sizes)
    q = (query.join(sizes, "_g")
         .withColumn("_qb", _block(F.col("_nqb")))
         .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_nrb") - 1)))
         .drop("_nqb", "_nrb", "_u"))
    r = (ref.join(sizes, "_g")
         .withColumn("_rb", _block(F.col("_nrb")))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)))
         .drop("_nqb", "_nrb", "_u"))
    return q, r


def _matrix(s: pd.Series) -> np.ndarray:
    if len(s) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in s])


def nearest(query: DataFrame, ref: DataFrame, qid: str, rid: str, label: str, vector: str, k: int,
            fold: str | None = None, group: str | None = None, box: str | None = None, reach: str | None = None,
            block_rows: int = SEARCH_ROWS) -> DataFrame:
    """The ``k`` reference rows nearest to each query row (Euclidean), ties broken
    by the smaller reference id.

    ``query`` has ``qid`` and ``vector`` (and ``fold``/``group`` when given);
    ``ref`` has ``rid``, ``label`` and ``vector``. With ``fold``, reference rows of
    the query row's own fold are skipped. ``box`` limits a query's neighbours to a part of
    space: it lists the lower and then the upper limits of the first coordinates, the upper ones
    excluded. Neighbours beyond the distance ``reach`` may be left out. Returns
    ``(qid, neighbour_id, label, dist, rank)`` with ranks 1..k.
    """
    qcols = [F.col(qid).alias("q"), F.col(vector).alias("v")]
    rcols = [F.col(rid).alias("r"), F.col(label).alias("lab"), F.col(vector).alias("v")]
    if fold:
        qcols.append(F.col(fold).cast("int").alias("f"))
        rcols.append(F.col(fold).cast("int").alias("f"))
    if group:
        qcols.append(F.col(group).alias("grp"))
        rcols.append(F.col(group).alias("grp"))
    qcols += [F.col(c).alias(name) for c, name in ((box, "box"), (reach, "reach")) if c]
    q, r = _blocked(query.select(*qcols), ref.select(*rcols), "q", "r", block_rows,
                    "grp" if group else None)
    q = q.drop("grp") if group else q
    r = r.drop("grp") if group else r
    label_type = ref.schema[label].dataType.simpleString()
    id_type = ref.schema[rid].dataType.simpleString()
    qid_type = query.schema[qid].dataType.simpleString()
    schema = f"q {qid_type}, r {id_type}, lab {label_type}, dist double"

    def top(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if len(qp) == 0 or len(rp) == 0:
            return pd.DataFrame({"q": [], "r": [], "lab": [], "dist": []})
        rp = rp.sort_values("r", kind="stable")
        own, other = (x["f"].to_numpy() if fold else None for x in (qp, rp))

        def same_fold(some: np.ndarray, near: np.ndarray) -> np.ndarray:
            return own[some, None] == other[near]

        found, row, dist = closest(_matrix(qp["v"]), _matrix(rp["v"]), k, qp["reach"].to_numpy() if reach else None,
                                   _matrix(qp["box"]) if box else None, same_fold if fold else None)
        return pd.DataFrame({"q": qp["q"].to_numpy()[found], "r": rp["r"].to_numpy()[row],
                             "lab": rp["lab"].to_numpy()[row], "dist": dist})

    cand = (q.groupBy("_g", "_qb", "_rb").cogroup(r.groupBy("_g", "_qb", "_rb"))
            .applyInPandas(top, schema))
    w = Window.partitionBy("q").orderBy("dist", "r")
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("q").alias(qid), F.col("r").alias("neighbour_id"), F.col("lab").alias(label),
                    "dist", "rank"))


def vote(neighbours: DataFrame, qid: str, label: str, ks: Sequence[int]) -> DataFrame:
    """Majority label among the first ``k`` neighbours for each ``k`` in ``ks``;
    ties go to the smallest label. Returns ``(k, qid, predicted)``.

    Each neighbour is counted for every ``k`` at or above its rank, so one
    grouping serves all values of ``k``."""
    ks_col = F.array(*[F.lit(int(k)) for k in ks])
    counts = (neighbours.withColumn("k", F.explode(F.filter(ks_col, lambda k: F.col("rank") <= k)))
              .groupBy("k", qid, label).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("k", qid).orderBy(F.col("_n").desc(), F.col(label))
    return (counts.withColumn("_o", F.row_number().over(w)).where(F.col("_o") == 1)
            .select("k", qid, F.col(label).alias("predicted")))


def _cluster_sums(a: np.ndarray, a_cluster: np.ndarray, b: np.ndarray, b_cluster: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed distances from the rows of ``a`` to every cluster of ``b``, and from the rows of ``b`` to
    every cluster of ``a``. Clusters are numbered from 0, and rows are sorted by them.

    Distances come from inner products. Where these cancel out, as between near copies, they are taken
    from the differences."""
    middle = b.mean(axis=0)
    a, b = a - middle, b - middle
    aa, bb = np.square(a).sum(axis=1), np.square(b).sum(axis=1)
    one_a, one_b = np.ones((len(a), 1)), np.ones((len(b), 1))
    left, right = np.hstack([-2 * a, aa[:, None], one_a]), np.hstack([b, one_b, bb[:, None]])
    from_a, from_b = np.zeros((len(a), b_cluster[-1] + 1)), np.zeros((len(b), a_cluster[-1] + 1))
    for i in range(0, len(a), 256):
        rows = slice(i, i + 256)
        a_here, a_first = np.unique(a_cluster[rows], return_index=True)
        for j in range(0, len(b), 1024):
            cols = slice(j, j + 1024)
            b_here, b_first = np.unique(b_cluster[cols], return_index=True)
            d = left[rows] @ right[cols].T
            if d.min() <= _CANCELLED * (aa[rows].max() + bb[cols].max()):
                p, r = np.nonzero(d <= _CANCELLED * (aa[rows, None] + bb[cols]))
                for n in range(0, len(p), 1 << 14):
                    some = p[n:n + (1 << 14)], r[n:n + (1 << 14)]
                    d[some] = np.square(a[i + some[0]] - b[j + some[1]]).sum(axis=1)
            np.sqrt(d, out=d)
            from_a[rows, b_here] += np.add.reduceat(d, b_first, axis=1)
            for c, begin, end in zip(a_here, a_first, [*a_first[1:], len(d)]):
                from_b[cols, c] += d[begin:end].sum(axis=0)
    return from_a, from_b


def _sum_rows(rows: pd.DataFrame, others: pd.DataFrame, sums: np.ndarray) -> pd.DataFrame:
    """``sums`` of distances from ``rows`` to the clusters of ``others``, one row each."""
    labels, n = np.unique(others["c"].to_numpy(), return_counts=True)
    return pd.DataFrame({"q": np.repeat(rows["id"].to_numpy(), len(labels)), "qc": np.repeat(rows["c"].to_numpy(), len(labels)),
                         "rc": np.tile(labels, len(rows)), "dsum": sums.reshape(-1), "n": np.tile(n, len(rows)).astype("int64")})


def _both_ways(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    a, b = a.sort_values("c", kind="stable"), b.sort_values("c", kind="stable")
    numbers = [np.unique(x["c"].to_numpy(), return_inverse=True)[1] for x in (a, b)]
    from_a, from_b = _cluster_sums(_matrix(a["v"]), numbers[0], _matrix(b["v"]), numbers[1])
    return _sum_rows(a, b, from_a), _sum_rows(b, a, from_b)


def cluster_distance_sums(query: DataFrame, ref: DataFrame, qid: str, rid: str, cluster: str,
                          vector: str, block_rows: int | None = None) -> DataFrame:
    """For each query row and each reference cluster: the sum of Euclidean
    distances to that cluster's rows and their count.
    Returns ``(qid, cluster, ref_cluster, dsum, n)``.

    Where ``query`` is ``ref``, each pair of blocks meets once and serves the rows of both. Blocks hold
    ``block_rows`` rows, by default as many as keep their vectors and sums within a few dozen megabytes."""
    r = ref.select(F.col(rid).alias("id"), F.col(cluster).alias("c"), F.col(vector).alias("v"))
    qid_type = query.schema[qid].dataType.simpleString()
    ctype = query.schema[cluster].dataType.simpleString()
    schema = f"q {qid_type}, qc {ctype}, rc {ctype}, dsum double, n bigint"
    size = r.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("width"), F.count_distinct("c").alias("clusters")).first()
    if block_rows is None:
        block_rows = max(BLOCK_ROWS, _BLOCK_VALUES // max(size["width"] or 1, 5 * size["clusters"], 1))
        # Small tables are cut too, so that there is work for many tasks.
        block_rows = min(block_rows, max(BLOCK_ROWS, -(-size["rows"] // 8)))

    if query is ref:
        blocks = max(1, -(-size["rows"] // block_rows))
        own, other = F.col("_b"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        pairs = (r.withColumn("_b", F.least(F.floor(F.rand(1) * blocks), F.lit(blocks - 1)).cast("int")).withColumn("_o", other)
                 .select("id", "c", "v", "_b", F.least(own, "_o").alias("_low"), F.greatest(own, "_o").alias("_high")))

        def meet(rows: pd.DataFrame) -> pd.DataFrame:
            low = rows["_b"] == rows["_low"]
            if rows["_low"].iloc[0] == rows["_high"].iloc[0]:
                return _both_ways(rows, rows)[0]
            if low.all() or not low.any():
                return pd.DataFrame({"q": [], "qc": [], "rc": [], "dsum": [], "n": []})
            return pd.concat(_both_ways(rows[low], rows[~low]))

        part = pairs.groupBy("_low", "_high").applyInPandas(meet, schema)
    else:
        q, r = _blocked(query.select(F.col(qid).alias("id"), F.col(cluster).alias("c"), F.col(vector).alias("v")), r,
                        "id", "id", block_rows, None)

        def sums(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
            if len(qp) == 0 or len(rp) == 0:
                return pd.DataFrame({"q": [], "qc": [], "rc": [], "dsum": [], "n": []})
            return _both_ways(qp, rp)[0]

        part = (q.groupBy("_g", "_qb", "_rb").cogroup(r.groupBy("_g", "_qb", "_rb"))
                .applyInPandas(sums, schema))
    return (part.groupBy("q", "qc", "rc").agg(F.sum("dsum").alias("dsum"), F.sum("n").alias("n"))
            .select(F.col("q").alias(qid), F.col("qc").alias(cluster), F.col("rc").alias("ref_cluster"),
                    "dsum", "n"))


def silhouette_values(query: DataFrame, ref: DataFrame, qid: str, cluster: str, vector: str,
                      block_rows: int | None = None) -> DataFrame:
    """Per query row ``s = (b - a) / max(a, b)``, where ``a`` is the mean distance to
    the other rows of its cluster and ``b`` the least mean distance to another
    cluster, both over ``ref`` (which contains the query rows). ``s`` is 0 for a
    row alone in its cluster or with ``a = b = 0``, and NULL when there is no
    other cluster. Returns ``(qid, s)``."""
    sums = cluster_distance_sums(query, ref, qid, qid, cluster, vector, block_rows)
    same = F.col("ref_cluster") == F.col(cluster)
    per = sums.groupBy(qid).agg(
        F.sum(F.when(same, F.col("dsum"))).alias("a_sum"),
        F.sum(F.when(same, F.col("n"))).alias("a_n"),
        F.min(F.when(~same, F.col("dsum") / F.col("n"))).alias("b"))
    a = F.col("a_sum") / (F.col("a_n") - 1)
    s = (F.when(F.col("b").isNull(), F.lit(None).cast("double"))
         .when(F.col("a_n") <= 1, F.lit(0.0))
         .when((a == 0) & (F.col("b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - a) / F.greatest(a, F.col("b"))))
    return per.select(qid, s.alias("s"))

