"""Evaluation metrics as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.session import materialize

REPORT_SCHEMA = "class_name string, precision double, recall double, f1 double, support bigint"


def accuracy(df: DataFrame, label: str, pred: str) -> Column:
    """Aggregate expression: share of rows where ``pred`` equals ``label``."""
    return F.avg((F.col(label) == F.col(pred)).cast("double"))


def mean_squared_error(df: DataFrame, label: str, pred: str) -> float:
    return float(df.agg(F.avg(F.pow(F.col(label) - F.col(pred), 2))).first()[0] or 0.0)


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str, pred: str,
                          names: dict | None = None, classes: Sequence | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, then ``accuracy``, ``macro avg``
    and ``weighted avg`` rows; any 0/0 ratio is 0.

    Classes are those occurring as a true or predicted value (or ``classes``),
    shown through ``names`` when given. The only data pass is one
    ``groupBy(label, pred).count()``; the rest works on the small confusion table.
    """
    spark = df.sparkSession
    conf = materialize(df.groupBy(F.col(label).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n")),
                       "confusion")
    true_n = conf.groupBy(F.col("t").alias("c")).agg(F.sum("n").alias("support"))
    pred_n = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    hit = conf.where(F.col("t") == F.col("p")).groupBy(F.col("t").alias("c")).agg(F.sum("n").alias("hit"))
    if classes is not None:
        cls = spark.createDataFrame([(c,) for c in classes], conf.select(F.col("t").alias("c")).schema)
    else:
        cls = true_n.select("c").union(pred_n.select("c")).where(F.col("c").isNotNull()).distinct()
    per = (cls.join(true_n, "c", "left").join(pred_n, "c", "left").join(hit, "c", "left")
           .na.fill(0, ["support", "predicted", "hit"])
           .withColumn("precision", _ratio(F.col("hit"), F.col("predicted")))
           .withColumn("recall", _ratio(F.col("hit"), F.col("support")))
           .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                    F.col("precision") + F.col("recall"))))
    if names:
        m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
        per = per.withColumn("class_name", F.coalesce(m[F.col("c")], F.col("c").cast("string")))
    else:
        per = per.withColumn("class_name", F.col("c").cast("string"))
    per = per.select("class_name", "precision", "recall", "f1", F.col("support").cast("bigint"),
                     "hit")
    tot = per.agg(F.sum("support").alias("total"), F.sum("hit").alias("hits"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
                  _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
                  _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    tot = tot.withColumn("all", F.lit(conf.agg(F.sum("n")).first()[0] or 0))
    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        F.col("all").cast("bigint").alias("support"))

    none = F.lit(None)
    summary = tot.select(F.inline(F.array(
        row("accuracy", none, none, _ratio(F.col("hits"), F.col("all"))),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")))))
    return per.drop("hit").unionByName(summary)
