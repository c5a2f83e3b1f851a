"""Multinomial naive Bayes over long ``(doc, term, weight)`` tables.

With ``theta(c, t) = (W(c, t) + a) / (W(c) + a V)``, a document's score for class
``c`` is::

    ln prior(c) + sum_t w(t) ln(a + W(c, t)) - S ln(W(c) + a V),   S = sum_t w(t)

and ``ln(a + W(c, t)) = ln a`` wherever ``W(c, t) = 0``. Only the (term, class)
pairs seen in training therefore need a join; the rest is a per-class
constant times ``S``. No class x vocabulary table is ever built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.text import log_prior_table, look_up_terms
from tabml.session import materialize


@dataclass
class NaiveBayes:
    classes: list
    log_prior: list[float]
    log_norm: list[float]     # ln(W(c) + a V) per class
    class_terms: DataFrame    # (term, class, lw) with lw = ln(a + W) - ln a
    alpha: float

    def predict(self, weights: DataFrame, docs: DataFrame, key: str, label_type: str = "string") -> DataFrame:
        """Predicted class for every row of ``docs`` (column ``key``) from its term
        weights; ties go to the first class in sorted order.

        The class terms are folded into one row per term holding a map from class
        to ``lw`` (at most one entry per class), so one lookup and one group-by per
        document give every class's sparse sum. ``weights`` should be a stored table.
        """
        la = math.log(self.alpha)
        per_term = materialize(self.class_terms.groupBy("term").agg(
            F.map_from_entries(F.collect_list(F.struct("class", "lw"))).alias("_lw"), F.sum(-F.col("lw")).alias("_rarity")), "term-classes")
        often, rest = look_up_terms(weights, per_term, "_rarity")
        names = [f"_s{i}" for i in range(len(self.classes))]
        lw = [F.coalesce(F.element_at(F.col("_lw"), F.lit(c)), F.lit(0.0)) for c in self.classes]
        known = often.unionByName(rest).select(key, F.lit(0.0).alias("_S"), *[(F.col("weight") * x).alias(s) for x, s in zip(lw, names)])
        every = weights.select(key, F.col("weight").alias("_S"), *[F.lit(0.0).alias(s) for s in names])
        per_doc = every.unionByName(known).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("_S", *names)])
        d = docs.select(key).join(per_doc, key, "left")
        S = F.coalesce(F.col("_S"), F.lit(0.0))
        scores = F.array(*[self._score(i, S, la) for i in range(len(self.classes))])
        names = F.array(*[F.lit(c) for c in self.classes])
        best = F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))
        return d.select(key, best.cast(label_type).alias("predicted"))

    def _score(self, i: int, S: Column, la: float) -> Column:
        extra = F.coalesce(F.col(f"_s{i}"), F.lit(0.0))
        return F.lit(self.log_prior[i]) + S * F.lit(la - self.log_norm[i]) + extra


def fit_naive_bayes(weights: DataFrame, labels: DataFrame, key: str, label: str,
                    alpha: float = 1.0) -> NaiveBayes:
    """Fit on training weights ``(key, term, weight)`` and labels ``(key, label)``;
    the prior is each class's share of the labelled training documents."""
    classes_prior = log_prior_table(labels, label)
    classes = [c for c, _ in classes_prior]
    # Documents without a label add to the vocabulary, so one pass over the weights gives both.
    w = weights.join(labels.select(key, F.col(label).alias("class"), F.lit(True).alias("labelled")), key, "left")
    ct = materialize(w.groupBy("labelled", "class", "term").agg(F.sum("weight").alias("W")), "class-terms")
    vocab = ct.select("term").distinct().count()
    ct = ct.where("labelled")
    totals = dict(ct.groupBy("class").agg(F.sum("W").alias("T")).collect())
    log_norm = [math.log(float(totals.get(c, 0.0) or 0.0) + alpha * vocab) for c in classes]
    lw = F.log(F.lit(alpha) + F.col("W")) - F.lit(math.log(alpha))
    return NaiveBayes(classes, [p for _, p in classes_prior], log_norm,
                      ct.select("term", "class", lw.alias("lw")), alpha)
