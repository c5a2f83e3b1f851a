"""How filters interact: what each one removes, at every place in every order.

Filters that are applied one after another share the documents that several of them would
remove. A removal game describes this: a coalition of filters removes every document that
fails at least one of them. Its Hart-Mas-Colell potential P is defined by recursion over the
coalitions, |S| P(S) = v(S) + sum of P(S without i), where v(S) is what S removes. A filter's
Shapley value, its mean removal over all orders, is the potential of all filters minus the
potential without it. What a filter removes at one step of one order is the difference between
two coalitions.

Texts are read once. After that, only the number of documents for each part and each set of
failed filters matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.blocks import NO_ID
from tabml.session import materialize

TEXT_FILTERS = "ABCDE"
_COPY = 1 << TEXT_FILTERS.index("E")
_CAPITALS = bytes(range(65, 91))
_MARKS = b"#$%&*|"
_UNPACKED = 256  # texts that a task holds as Python objects at a time


def text_failures(text: bytes) -> int:
    """Which filters a UTF-8 text fails by itself, one bit each: A under 50 words, B under 65 %
    distinct words, C over 5 % capitals A-Z, D a character of ``#$%&*|``."""
    words = text.split()  # bytes split at ASCII white space alone
    characters = len(text) if text.isascii() else len(text.decode("utf-8", "replace"))
    return ((len(words) < 50)
            | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * characters) << 2
            | (len(text.translate(None, _MARKS)) < len(text)) << 3)


def _judge(batches):
    for batch in batches:
        for begin in range(0, batch.num_rows, _UNPACKED):
            some = batch.slice(begin, _UNPACKED)
            texts = some.column(2).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(1), pa.array(map(text_failures, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts])], names=["doc_id", "part", "fails", "digest"])


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``fails`` of every row: the bits of :func:`text_failures`, and
    that of filter E for texts identical to that of a smaller id. A missing text or part is empty.
    A missing id is larger than any other."""
    facts = materialize(docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        .mapInArrow(_judge, "doc_id long, part string, fails int, digest binary"), "facts")
    # Originals are looked up by digest and id together, so that a text with many copies spreads over all tasks.
    originals = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    return (facts.join(originals, ["digest", "doc_id"], "left")
            .select(F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "part",
                    F.when(F.col("original"), F.col("fails")).otherwise(F.col("fails") + _COPY).alias("fails")))


def removals(counts: np.ndarray) -> np.ndarray:
    """What every coalition removes. ``counts[s]`` documents fail exactly the filters in ``s``."""
    coalitions = np.arange(len(counts))
    return np.where(coalitions[:, None] & coalitions, counts, 0).sum(axis=1)


def potentials(removed: np.ndarray) -> list[int]:
    """The potential of every coalition, times the factorial of the number of filters: all whole numbers."""
    n = len(removed).bit_length() - 1
    scale, found = factorial(n), [0] * len(removed)
    for s in range(1, len(removed)):  # any coalition comes after those within it
        without = [found[s ^ (1 << i)] for i in range(n) if s >> i & 1]
        found[s] = (scale * int(removed[s]) + sum(without)) // len(without)
    return found


def _audit_part(rows: pd.DataFrame, filters: str, losses: Sequence[str]) -> pd.DataFrame:
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1).ravel()
    bits, which = bits.ravel(), orders.ravel()
    before, grand = after - bits, (1 << n) - 1
    games = {}
    for column in ("n", *losses):
        counts = np.zeros(1 << n, np.int64)
        counts[rows["fails"]] = rows[column]
        games[column] = removals(counts)
    v, potential = games["n"], potentials(games["n"])
    shapley = np.array([potential[grand] - potential[grand ^ (1 << i)] for i in range(n)])
    removed = v[after] - v[before]
    return pd.DataFrame({
        "part": rows["part"].iloc[0], "filter_order": np.repeat(["".join(filters[i] for i in o) for o in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)), "kept": rows["n"].sum() - v[after], "removed": removed,
        "redundant": v[bits] - removed, "unique_fails": v[grand] - v[grand ^ bits],
        **{f"{c}_lost": games[c][after] - games[c][before] for c in losses}, "shapley": shapley[which]})


def audit_filters(failures: DataFrame, filters: str, losses: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order, for each part of the documents.

    ``failures`` has one row per document: ``part``, ``fails`` (bit i stands for the filter with
    letter i of ``filters``) and a boolean column for each name in ``losses``. Returns ``part``,
    ``filter_order``, ``step``, and numbers of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fail its filter but were removed earlier), ``unique_fails`` (fail no other
    filter), those of each loss that it removes (``<loss>_lost``), and ``shapley``, its filter's
    removals summed over all orders. All orders are listed, so this suits up to about seven filters.
    """
    counts = failures.groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.count(F.when(F.col(c), 1)).alias(c) for c in losses])
    lost = "".join(f"{c}_lost long, " for c in losses)
    return counts.groupBy("part").applyInPandas(
        lambda rows: _audit_part(rows, filters, losses),
        f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, {lost}shapley long")


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       part_col: str = "source") -> DataFrame:
    """:func:`audit_filters` for the five text filters of :func:`failed_filters`.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic if one of its
    labels is 1. Rows with the same id are documents of their own that share labels. Texts of any
    length are judged whole. Other columns are ignored, and an empty table gives an empty result.
    """
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    return audit_filters(failed_filters(docs, id_col, text_col, part_col).join(known, "doc_id", "left"),
                         TEXT_FILTERS, ["good", "toxic"])
