"""Word segmentation of unspaced text (such as Chinese) with a word-frequency lexicon of any size.

A text is cut into the words of least total cost. A word costs ``-ln(freq / total)``, rounded to six
decimals, where ``total`` adds up the whole lexicon. Possible words are those of the lexicon, every
single character, and every whole run of letters and digits that aren't Han characters; the latter two
count once if they are not listed. Between equal totals the longer word wins where the cuts first differ.

The lexicon stays distributed. Texts are dealt to blocks of a few hundred thousand characters. Each
block looks up the distinct strings that occur in it by a join, and so holds no more words than its
own texts. A bit table of fixed size, sent to every task, rules out most strings that are no words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import materialize

BLOCK_CHARS = 1 << 18
STRETCH = 1 << 14  # characters whose strings are held at a time
SLOTS = 1 << 22  # bits of the table that rules strings out
_RUN = regex.compile(r"[[\p{L}\p{Nd}]--\p{Han}]+", regex.V1)


def _cut(text: str, costs: dict[str, int], longest: int, unlisted: int) -> list[str]:
    """The words of least cost; ``costs`` are in millionths, so that equal totals are equal."""
    n = len(text)
    runs = {m.start(): m.end() - m.start() for m in _RUN.finditer(text)}
    least, size = [0] * (n + 1), [1] * n
    for i in range(n - 1, -1, -1):
        least[i] = costs.get(text[i], unlisted) + least[i + 1]
        lengths = range(2, min(longest, n - i) + 1)
        if runs.get(i, 1) > longest:
            lengths = [*lengths, runs[i]]
        for length in lengths:
            cost = costs.get(text[i:i + length])
            if cost is None:
                if length != runs.get(i):
                    continue
                cost = unlisted
            if cost + least[i + length] <= least[i]:
                least[i], size[i] = cost + least[i + length], length
    words, i = [], 0
    while i < n:
        words.append(text[i:i + size[i]])
        i += size[i]
    return words


def _possible_words(longest: int, listed) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct strings of (block, text) rows that may be in the lexicon."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = listed.value
        for batch in batches:
            found = set()
            for block, text in zip(*(c.to_pylist() for c in batch.columns)):
                for begin in range(0, len(text), STRETCH):
                    starts = range(begin, min(begin + STRETCH, len(text)))
                    for s in {text[i:i + n] for i in starts for n in range(1, min(longest, len(text) - i) + 1)}:
                        slot = zlib.crc32(s.encode()) % SLOTS
                        if bits[slot >> 3] >> (slot & 7) & 1:
                            found.add((block, s))
            yield pa.RecordBatch.from_pydict({"_block": pa.array([b for b, _ in found], pa.int64()),
                                              "word": pa.array([s for _, s in found], pa.string())})

    return task


def segment(texts: DataFrame, lexicon: DataFrame, key: str = "text_id", text: str = "text", word: str = "word",
            freq: str = "freq") -> DataFrame:
    """``(key, words)`` of every row of ``texts``: all its words in order, which joined give the text back.

    A missing or empty text has no words. Frequencies of a repeated word add up; rows of the lexicon with
    an empty word or a frequency below 1 are ignored. Repeated keys and texts keep a row each.
    """
    spark = texts.sparkSession
    known = materialize(lexicon.where((F.col(word) != "") & (F.col(freq) >= 1)).groupBy(F.col(word).alias("word"))
                        .agg(F.sum(freq).alias("freq")), "lexicon")
    total, longest = known.agg(F.sum("freq"), F.max(F.length("word"))).first()
    total, longest = total or 1, longest or 1
    used = np.zeros(SLOTS, bool)
    used[known.select((F.crc32("word") % SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    listed = spark.sparkContext.broadcast(np.packbits(used, bitorder="little").tobytes())
    unlisted = round(round(-math.log(1 / total), 6) * 1e6)

    # Places are stored, so that a task that runs again finds its texts in the same block.
    placed = materialize(texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                                      F.monotonically_increasing_id().alias("_place")), "placed-texts")
    chars = placed.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(chars / BLOCK_CHARS))
    placed = placed.select("key", "text", F.pmod(F.xxhash64("_place"), F.lit(blocks)).alias("_block"))
    costs = known.select("word", F.round(F.round(-F.ln(F.col("freq") / F.lit(float(total))), 6) * 1e6).cast("long").alias("cost"))
    found = (placed.select("_block", "text").mapInArrow(_possible_words(longest, listed), "_block long, word string")
             .distinct().join(costs, "word"))

    def cut_block(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        cost = dict(zip(words["word"], words["cost"].tolist()))
        return pd.DataFrame({"key": rows["key"], "words": [_cut(t, cost, longest, unlisted) for t in rows["text"]]})

    key_type = texts.schema[key].dataType.simpleString()
    return (placed.groupBy("_block").cogroup(found.groupBy("_block"))
            .applyInPandas(cut_block, f"key {key_type}, words array<string>").withColumnRenamed("key", key))
