"""Tree models through MLlib, plus a per-node profile of a fitted tree.

MLlib grows trees level by level with distributed split statistics. The node
profile re-reads the fitted tree from its saved form, turns each node's path
into a Spark condition and counts, in one aggregation pass, the rows and
classes reaching every node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tree_nodes(spark: SparkSession, model, path: str) -> list[dict]:
    """Nodes of a fitted MLlib decision tree as dicts (id, prediction, impurity,
    children and split), read from the model saved at ``path``."""
    model.write().save(path)
    rows = spark.read.parquet(f"{path}/data").collect()
    return [r.asDict(recursive=True) for r in rows]


def node_conditions(nodes: list[dict], features: Sequence[Column]) -> dict[int, tuple[Column, int, str]]:
    """Condition (as a Column), depth and text of the path to every node.

    A continuous split sends ``x <= threshold`` left; ``features[i]`` is the
    value of feature ``i``."""
    by_id = {n["id"]: n for n in nodes}
    child = {c for n in nodes for c in (n["leftChild"], n["rightChild"]) if c >= 0}
    root = next(n["id"] for n in nodes if n["id"] not in child)
    out: dict[int, tuple[Column, int, str]] = {}

    def walk(nid: int, cond: Column, depth: int) -> None:
        out[nid] = (cond, depth, "")
        n = by_id[nid]
        if n["leftChild"] < 0:
            return
        s = n["split"]
        x = features[s["featureIndex"]]
        if s["numCategories"] < 0:
            go_left = x <= F.lit(float(s["leftCategoriesOrThreshold"][0]))
        else:
            go_left = x.isin([float(v) for v in s["leftCategoriesOrThreshold"]])
        walk(n["leftChild"], cond & go_left, depth + 1)
        walk(n["rightChild"], cond & ~go_left, depth + 1)

    walk(root, F.lit(True), 0)
    return out


def split_text(node: dict, names: Sequence[str]) -> str:
    if node["leftChild"] < 0:
        return "leaf"
    s = node["split"]
    name = names[s["featureIndex"]]
    if s["numCategories"] < 0:
        return f"{name} <= {s['leftCategoriesOrThreshold'][0]:.6g}"
    return f"{name} in {sorted(s['leftCategoriesOrThreshold'])}"


def node_profile(spark: SparkSession, df: DataFrame, model, names: Sequence[str], label: str,
                 path: str) -> DataFrame:
    """One row per node: depth, split text, rows of ``df`` reaching it, positives,
    Gini impurity of that class mix and the node's prediction. ``df`` holds the
    vector ``features``, in the order of ``names``."""
    from pyspark.ml.functions import vector_to_array

    nodes = tree_nodes(spark, model, path)
    df = df.select(label, vector_to_array("features").alias("values"))
    conds = node_conditions(nodes, [F.get("values", F.lit(i)) for i in range(len(names))])
    ids = sorted(conds)
    aggs = []
    for nid in ids:
        c = conds[nid][0]
        aggs += [F.sum(F.when(c, 1).otherwise(0)).alias(f"n{nid}"),
                 F.sum(F.when(c & (F.col(label) == 1), 1).otherwise(0)).alias(f"p{nid}")]
    counts = df.agg(*aggs).first()
    by_id = {n["id"]: n for n in nodes}
    rows = []
    for nid in ids:
        n, p = int(counts[f"n{nid}"] or 0), int(counts[f"p{nid}"] or 0)
        share = p / n if n else 0.0
        gini = 1.0 - share ** 2 - (1.0 - share) ** 2 if n else 0.0
        rows.append((nid, conds[nid][1], split_text(by_id[nid], names), n, p, n - p, gini,
                     float(by_id[nid]["prediction"])))
    return spark.createDataFrame(rows, "node_id int, depth int, split string, rows bigint, positives bigint, "
                                       "negatives bigint, gini double, prediction double")
