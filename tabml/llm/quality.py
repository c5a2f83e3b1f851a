"""Quality rules: a decision list learned from labelled documents.

:func:`text_statistics` measures every document. :func:`learn_rules` covers the bad documents
of a labelled sample one rule at a time: a rule grows by the threshold that gains most, and
is pruned on documents it didn't see. The list becomes one ordered Spark expression, which
rejects a document by the first rule that fits and keeps it if none does.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tabml.llm.blocks import (IS_SPACE, Block, document_ids, id_and_text, lines, mix, owners, stream_blocks, stripped,
                              text_codes, window_hashes, words)
from tabml.session import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)

# What rules may test. Shares are of words, lines or characters; a document without any has 0.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "coalesce(try_divide(word_chars, n_words), 0)",
    "symbol_share": "coalesce(try_divide(n_symbols, n_words), 0)",
    "mark_share": "coalesce(try_divide(n_marks, n_words), 0)",
    "capital_share": "coalesce(try_divide(n_capitals, word_chars), 0)",
    "dup_line_share": "coalesce(try_divide(n_dup_lines, n_lines), 0)",
    "repeat_share": "coalesce(try_divide(n_repeat_words, n_words), 0)",
    "line_words": "coalesce(try_divide(n_words, n_lines), 0)",
}


def _measure(block: Block) -> pa.RecordBatch:
    text, n = block.text, len(block.ids)
    _, _, codes, bounds = words(block)

    def total(flags: np.ndarray, cuts: np.ndarray = block.bounds) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])

    # Runs of three words within one document, and the words they cover when found again.
    again = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= 3:
        doc = owners(bounds)
        start = np.flatnonzero(doc[:-2] == doc[2:])
        runs = mix(window_hashes(codes, 3)[start] + mix(doc[start].astype(np.uint64)))
        _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
        start = start[count[which] > 1]
        np.add.at(again, start, 1)
        np.add.at(again, start + 3, -1)
    begin, end, line_bounds = lines(block)
    solid, solid_end = stripped(text, begin, end)
    doc = owners(line_bounds)
    keys = mix(text_codes(text, begin, end) + mix(doc.astype(np.uint64)))
    full = np.flatnonzero(solid_end > solid)
    copies = np.zeros(len(begin), bool)
    copies[full] = True
    copies[full[np.unique(keys[full], return_index=True)[1]]] = False
    inside = ~IS_SPACE[text]
    columns = [np.diff(bounds), total(inside & ((text & 0xC0) != 0x80)), total(_SYMBOLS[text]),
               total(copies, line_bounds), total(np.cumsum(again[:-1]) > 0, bounds), np.diff(line_bounds),
               total(_CAPITALS[text]), total(_MARKS[text])]
    return pa.RecordBatch.from_arrays([document_ids(block.ids), *(pa.array(c.astype(np.int64)) for c in columns)],
                                      names=["doc_id", *COUNTS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``doc_id`` and the counts named in COUNTS.

    ``word_chars`` are the characters of its words, ``n_dup_lines`` the lines equal to an
    earlier one, and ``n_repeat_words`` the words in runs of three that occur again. Blank
    lines are no copies. A missing text has no words and one line."""
    def measure(batches):
        for block in stream_blocks(batches):
            yield _measure(block)

    return id_and_text(docs, id_col, text_col).mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def fits(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} double('{self.threshold!r}')"


def _fits(rule: list[Condition], table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table), bool), *(c.fits(table) for c in rule)])


def _grow(table: pd.DataFrame, bad: np.ndarray, longest: int) -> list[Condition]:
    """Add the condition with the largest information gain until no good document is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(table), bool)
    while len(rule) < longest and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best = (0.0, None)
        for name in FEATURES:
            values = table[name].to_numpy()
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    both = inside & (values > threshold if above else values <= threshold)
                    p1, n1 = (both & bad).sum(), (both & ~bad).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        best = max(best, (gain, Condition(name, above, float(threshold))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].fits(table)
    return rule


def learn_rules(sample: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, longest: int = 4,
                most_rules: int = 20, seed: int = 0) -> list[list[Condition]]:
    """Ordered rules that cover bad documents. Two thirds of the sample grow rules and one
    third prunes them. Learning ends with the first rule whose share of bad documents, among
    those it covers in the pruning part, is under ``precision``."""
    grow = np.random.default_rng(seed).random(len(sample)) < 2 / 3
    rules: list[list[Condition]] = []
    left = np.ones(len(sample), bool)
    while len(rules) < most_rules and (left & grow & bad).any():
        rule = _grow(sample[left & grow], bad[left & grow], longest)
        check, check_bad = sample[left & ~grow], bad[left & ~grow]

        def worth(size: int) -> float:
            hit = _fits(rule[:size], check)
            return ((hit & check_bad).sum() - (hit & ~check_bad).sum()) / max(1, hit.sum())

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        hit = _fits(rule, check)
        if not rule or (hit & check_bad).sum() < max(1, precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~_fits(rule, sample)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list over the counts: the number of the first rule that fits, or null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(F.expr(" and ".join(c.sql() for c in rule)), i).otherwise(out)
    return out


def _judge(measured: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumns({"base_failed": failed, "rule": verdict(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def _rules_from(measured: DataFrame, labels: DataFrame, id_col: str, sample_rows: int, precision: float) -> list[list[Condition]]:
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), (F.col("quality") == 0).alias("bad")).where("bad is not null")
    features = [F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()]
    sample = (measured.join(known, "doc_id").select("doc_id", *features, "bad")
              .orderBy(F.xxhash64("doc_id"), *FEATURES, "bad").limit(sample_rows).toPandas())
    return learn_rules(sample, sample["bad"].to_numpy(bool), precision)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = 20_000, precision: float = 0.95) -> DataFrame:
    """Measure every document and keep or reject it by rules learned from ``labels``.

    ``labels`` has the id column and ``quality`` (0 is bad; missing ones are left out). Rules
    are learned from at most ``sample_rows`` labelled documents, those with the smallest hash
    of their id. Returns ``doc_id``, the counts of :func:`text_statistics`, ``base_failed``
    (under 50 words, or over half of them in repeated runs), ``rule`` and ``kept``. Without
    labelled documents of both kinds only the base rule rejects. An empty table gives an
    empty result.
    """
    measured = materialize(text_statistics(docs, id_col, text_col), "statistics")
    return _judge(measured, _rules_from(measured, labels, id_col, sample_rows, precision))


def keep_good_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = 20_000, precision: float = 0.95) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    Each row is judged by its own text, so rows with the same id can part. Texts are measured
    twice, to learn the rules and to apply them, and are never shuffled or stored.
    """
    rules = _rules_from(text_statistics(docs, id_col, text_col), labels, id_col, sample_rows, precision)
    schema = StructType().add("row", docs.schema)
    for name in COUNTS:
        schema = schema.add(name, LongType())

    def measure(batches):
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch.column(1)], names=["id", "text"])
            counts = [_measure(block) for block in stream_blocks([texts])]
            if counts:
                found = pa.Table.from_batches(counts).combine_chunks()
                yield pa.RecordBatch.from_arrays([batch.column(0), *(found[c].combine_chunks() for c in COUNTS)],
                                                 names=["row", *COUNTS])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    return _judge(rows.mapInArrow(measure, schema), rules).where("kept").select("row.*")
