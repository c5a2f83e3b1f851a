"""Exact nearest neighbours by cells, without comparing every pair of rows.

A tree of axis-parallel cuts, placed by a sample of the reference rows, divides space into
cells of about equal numbers of rows. Each query is first compared with the rows of its own
cell. The k-th distance found there bounds the search: only cells that reach within that
distance can hold a nearer row, or one that ties. The cuts decide how much work there is, not
what is found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.blocks import nearest
from tabml.operators.nearby import Cells, cut_cells
from tabml.session import materialize

CELL_ROWS = 16_384
SAMPLED = 32  # reference rows sampled for each cell, to place the cuts


def _points(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _own_cell(cells: Cells, vector: str) -> Column:
    @F.pandas_udf("long")
    def own(vectors: pd.Series) -> pd.Series:
        return pd.Series(cells.of(_points(vectors)) if len(vectors) else [], dtype="int64")

    return own(F.col(vector))


def _other_cells(cells: Cells, vector: str, reach: str, box: str | None) -> Column:
    @F.pandas_udf("array<long>")
    def others(vectors: pd.Series, reach: pd.Series, boxes: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        points = _points(vectors)
        which, cell = cells.within(points, reach.to_numpy(), _points(boxes) if box else None)
        other = cell != cells.of(points)[which]
        which, cell = which[other], cell[other]
        order = np.argsort(which, kind="stable")
        return pd.Series(np.split(cell[order], np.searchsorted(which[order], np.arange(1, len(points)))))

    return others(F.col(vector), F.col(reach), F.col(box or reach))


def nearest_by_cells(query: DataFrame, ref: DataFrame, qid: str, rid: str, label: str, vector: str, k: int,
                     fold: str | None = None, box: str | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` reference rows nearest to each query row, as :func:`tabml.operators.blocks.nearest`
    finds them, ties broken by the smaller reference id. ``qid`` is unique. Both tables are read
    more than once, so they should be stored ones."""
    rows = ref.count()
    depth = max(0, math.ceil(math.log2(max(rows, 1) / cell_rows)))
    if depth == 0:
        return nearest(query, ref, qid, rid, label, vector, k, fold=fold, box=box)
    share = min(1.0, SAMPLED * 2 ** depth / rows)
    cells = cut_cells(_points(ref.sample(share, seed=1).select(vector).toPandas()[vector]), depth)
    placed = ref.withColumn("_cell", _own_cell(cells, vector))
    first = materialize(nearest(query.withColumn("_cell", _own_cell(cells, vector)), placed, qid, rid, label, vector, k,
                                fold=fold, group="_cell", box=box), "own-cell")
    reach = (first.groupBy(F.col(qid).alias("_q")).agg(F.count("*").alias("_n"), F.max("dist").alias("_reach"))
             .where(F.col("_n") == k).select("_q", "_reach"))
    wider = (query.join(reach, query[qid] == F.col("_q"), "left")
             .withColumn("_reach", F.coalesce("_reach", F.lit(math.inf)))
             .withColumn("_cell", F.explode(_other_cells(cells, vector, "_reach", box))).drop("_q"))
    both = first.unionByName(nearest(wider, placed, qid, rid, label, vector, k, fold=fold, group="_cell", box=box, reach="_reach"))
    order = Window.partitionBy(qid).orderBy("dist", "neighbour_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
