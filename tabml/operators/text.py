"""Text features as long tables: tokens, term counts, vocabulary and TF-IDF.

A document's terms are rows ``(doc, term, n)``, never a dense vector, so the
vocabulary can grow without widening any row. Term statistics are group-bys
on ``term`` with partial aggregation, so very common terms cost one partial
row per task. Document norms are a window over the document's own terms.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import tokens
from tabml.operators.ranking import dense_ids

COMMON_TERMS = 100_000  # terms that every task holds; most words of most texts are among them


def tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, tokens)``: lower-case runs of two or more word characters."""
    return df.select(key, tokens(text).alias("tokens"))


def term_counts_of(tok: DataFrame, key: str, col: str = "tokens") -> DataFrame:
    """``(key, term, n)`` from a token-list column."""
    # An inner explode would first filter by the length of the list, and so tokenise twice.
    return (tok.select(key, F.explode_outer(col).alias("term")).where(F.col("term").isNotNull()).groupBy(key, "term")
            .agg(F.count(F.lit(1)).alias("n")))


def term_counts(df: DataFrame, key: str, text: str) -> DataFrame:
    return term_counts_of(tokenize(df, key, text), key)


def vocabulary(counts: DataFrame, key: str) -> DataFrame:
    """``(term, term_id, doc_freq, total)``; ids follow code-point order, 0-based."""
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("n").alias("total"))
    return dense_ids(stats, "term", "term_id").select("term", "term_id", "doc_freq", "total")


def idf_table(counts: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed inverse document frequency ``ln((1 + N) / (1 + df)) + 1`` per term."""
    return (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .select("term", (F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")))


def look_up_terms(rows: DataFrame, table: DataFrame, rarity: str, common: int = COMMON_TERMS) -> tuple[DataFrame, DataFrame]:
    """Inner join of ``rows`` with the stored ``table`` of one row per term, in two parts.

    The ``common`` terms of least ``rarity`` are broadcast, so rows with these stay where they are. Only
    the others, few of the rows, are shuffled by term."""
    terms = table.count()
    if terms <= common:
        return rows.join(F.broadcast(table), "term"), rows.join(table, "term").limit(0)
    cut = table.agg(F.percentile_approx(rarity, common / terms, 100_000)).first()[0]
    often = table.where(F.col(rarity) < cut)
    rest = rows.join(F.broadcast(often.select("term")), "term", "left_anti")
    return rows.join(F.broadcast(often), "term"), rest.join(table.where(F.col(rarity) >= cut), "term")


def tfidf(counts: DataFrame, idf: DataFrame, key: str, common: int = COMMON_TERMS) -> DataFrame:
    """Unit-length TF-IDF weights ``(key, term, weight)``; terms absent from
    ``idf``, a stored table, are dropped before the norm is taken. ``counts`` should be stored too."""
    often, rest = look_up_terms(counts, idf, "idf", common)
    # Factors are shuffled, as they repeat with their term and so compress well. Products don't.
    found = often.unionByName(rest).select(key, "term", "n", "idf").repartition(key)
    raw = found.select(key, "term", (F.col("n") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def fit_tfidf(counts: DataFrame, key: str, n_docs: int | None = None) -> DataFrame:
    """IDF table from ``counts``; ``n_docs`` defaults to the documents with terms."""
    if n_docs is None:
        n_docs = counts.select(key).distinct().count()
    return idf_table(counts, n_docs)


def log_prior_table(labels: DataFrame, label: str) -> list[tuple[str, float]]:
    """Classes (sorted) with the log of their share of ``labels``; the class list
    is model state and is small."""
    rows = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in rows)
    return sorted((r[label], math.log(r["n"] / total)) for r in rows)
