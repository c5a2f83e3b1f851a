"""Where equal windows of tokens may stand: anchors shared across a corpus.

Two equal windows of ``width`` tokens contain the same ``gram``-token runs, so the run
with the smallest hash (the leftmost on ties) is the same in both. That run is the
window's anchor. Neighbouring windows mostly share their anchor, so a corpus has far
fewer anchors than windows, and a window can recur only if its anchor does.

:func:`with_recurring_anchors` finds the anchors that recur: each block sends 32-bit fingerprints of its
anchors to buckets, and gets back one bit for each. A false match of fingerprints costs
a little work later and changes no result, as contents are compared afterwards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.blocks import (Block, bucket_count, each_block, mix, pack_bytes, unpack_bytes,
                              window_hashes)


class Spans(NamedTuple):
    """Runs of windows with one anchor: the windows start at ``first`` to ``last``."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    prints: np.ndarray


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbouring values, leftmost on ties."""
    where, least, covered = np.arange(len(values), dtype=np.int32), values, 1
    while covered < width:
        step = min(covered, width - covered)
        right = least[step:] < least[:-step]
        where = np.where(right, where[step:], where[:-step])
        least = np.where(right, least[step:], least[:-step])
        covered += step
    return where


def anchored_spans(codes: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> Spans:
    """All windows of ``width`` tokens that lie within one document, by anchor."""
    if len(codes) < width:
        none = np.zeros(0, np.int64)
        return Spans(none, none, none, none.astype(np.uint64))
    hashes = window_hashes(codes, gram)
    anchor = _leftmost_minimum((hashes >> np.uint64(32)).astype(np.uint32), width - gram + 1)
    steps = np.zeros(len(anchor) + 1, np.int32)
    edges = bounds[1:-1]
    np.add.at(steps, np.clip(edges - width + 1, 0, len(anchor)), 1)
    np.add.at(steps, np.clip(edges, 0, len(anchor)), -1)
    whole = np.cumsum(steps[:-1]) == 0
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    ends = whole.copy()
    ends[:-1] &= ~whole[1:] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(begins)
    return Spans(first, np.flatnonzero(ends), anchor[first].astype(np.int64),
                 mix(hashes[anchor[first]] + np.uint64(1)))


def by_bucket(prints: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups fingerprints by bucket, and each bucket's bounds in it."""
    bucket = ((prints >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


# An anchor with more copies than this is frequent; operators deal those over many tasks.
FREQUENT = 2000


def _recurring(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's fingerprints in; for each block, two bits per fingerprint: whether it
    occurs twice or more, and whether it is frequent."""
    parts = [unpack_bytes(x, np.uint32) for x in rows["prints"]]
    prints = np.concatenate(parts)
    _, which, count = np.unique(prints, return_inverse=True, return_counts=True)
    seen = np.column_stack([count > 1, count > FREQUENT])[which]
    bits = np.split(seen, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                         "bits": [pack_bytes(np.packbits(b)) for b in bits]})


def with_recurring_anchors(blocks: DataFrame, tokens, width: int, gram: int, bucket_bytes: int) -> DataFrame:
    """The block table with ``answers``: for each bucket, which of the block's anchors recur.

    ``tokens(block)`` gives a block's token codes and its documents' bounds in them.
    """
    buckets = bucket_count(blocks, bucket_bytes)

    def send(batches):
        for _, block in each_block(batches):
            spans = anchored_spans(*tokens(block), width, gram)
            order, bounds = by_bucket(spans.prints, buckets)
            prints = spans.prints[order].astype(np.uint32)
            full = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(full, pa.int32()), "block": pa.array([block.block] * len(full), pa.int64()),
                "prints": pa.array([pack_bytes(prints[bounds[b]:bounds[b + 1]]) for b in full], pa.binary())})

    answers = (blocks.mapInArrow(send, "bucket int, block long, prints binary")
               .groupBy("bucket").applyInPandas(_recurring, "block long, bucket int, bits binary")
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
               .withColumn("buckets", F.lit(buckets)))
    return blocks.join(answers, "block")


def recurring_spans(row: dict, block: Block, tokens, width: int,
                    gram: int) -> tuple[np.ndarray, Spans, np.ndarray]:
    """A block's token bounds, its spans whose anchor recurs, and which of those are
    frequent, from the answers in the block's row."""
    codes, bounds = tokens(block)
    spans = anchored_spans(codes, bounds, width, gram)
    order, cuts = by_bucket(spans.prints, row["buckets"])
    bits = np.zeros((len(order), 2), bool)
    for answer in row["answers"]:
        a, b = cuts[answer["bucket"]], cuts[answer["bucket"] + 1]
        own = np.unpackbits(unpack_bytes(answer["bits"], np.uint8), count=2 * (b - a))
        bits[order[a:b]] = own.reshape(-1, 2).astype(bool)
    keep = bits[:, 0]
    return bounds, Spans(*(x[keep] for x in spans)), bits[keep, 1]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
