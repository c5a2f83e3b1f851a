"""Language-model scoring by deleted interpolation.

The model mixes three estimates of the next word: its share after the word before it, its
share in the corpus, and a uniform share that also covers unknown words. The mixture weights
depend on how frequent the word before is. They are learned by expectation-maximisation on
one part of the training documents, with the counts of all the others; the model then uses
the counts of all training documents.

Blocks send their distinct n-grams with counts to buckets, which add them up over the corpus
and send the totals back. After that, scores need neither the text nor another shuffle.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.blocks import (LOWER, NO_ID, Block, bucket_count, document_ids, each_block, mix, pack_ascending, pack_bytes,
                              pack_planes, text_blocks, unpack_ascending, unpack_bytes, unpack_planes, words)
from tabml.session import materialize

BUCKET_BYTES = 16 << 20
CONTEXTS = 24  # weights for contexts seen 0, 1, 2-3, 4-7, ... times
_END = np.uint64(0x5851F42D4C957F2D)


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every token and of every pair that ends in it, and the documents' bounds.
    Each document ends with an end token, which is also what its first word follows."""
    _, _, codes, bounds = words(block, lower=True)
    codes = np.insert(codes, bounds[1:], _END)
    before = np.concatenate([[_END], codes[:-1]])
    # The highest 56 bits are the key, and the lowest of them tells words from pairs.
    odd = np.uint64(1 << 8)
    return mix(codes) | odd, mix(mix(before) + codes) & ~odd, bounds + np.arange(len(bounds))


def _parts(ids: np.ndarray, folds: int) -> np.ndarray:
    """The fold of every document, by the CRC of its id as text."""
    return np.array([zlib.crc32(b"" if i == NO_ID else str(i).encode()) % folds for i in ids.tolist()], np.int64)


def _distinct(block: Block, buckets: int):
    """A block's distinct keys in bucket order, each token's and pair's place among them, and bounds."""
    ones, pairs, bounds = _grams(block)
    keys, place = np.unique(np.concatenate([ones, pairs]) >> np.uint64(8), return_inverse=True)
    bucket = ((keys >> np.uint64(24)) * np.uint64(buckets)) >> np.uint64(32)
    return keys, place, np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64)), bounds


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's keys and counts in; each block gets the corpus totals of its keys back."""
    parts = [unpack_ascending(x) for x in rows["keys"]]
    known, place = np.unique(np.concatenate(parts), return_inverse=True)
    trained, deleted = (np.concatenate([unpack_planes(x).astype(np.int64) for x in rows[c]]) for c in ("trained", "deleted"))
    totals = [np.bincount(place, counts, len(known)).astype(np.int64) for counts in (trained, deleted)]
    # Only blocks with deleted documents ask for their share of the counts.
    answers = {"trained": totals[0][place], "deleted": np.where(deleted > 0, totals[1][place], 0)}
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    vocabulary = np.zeros(len(rows), np.int64)
    vocabulary[0] = np.count_nonzero((known & np.uint64(1) == 1) & (totals[0] > 0))
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "vocabulary": vocabulary,
                         **{c: [pack_planes(x) for x in np.split(t, cuts)] for c, t in answers.items()}})


def _context(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(seen.astype(float))[1], CONTEXTS - 1)


def _estimates(ones: np.ndarray, pairs: np.ndarray, seen: np.ndarray, tokens: int, vocabulary: int) -> np.ndarray:
    """Uniform, single-word and pair estimates of every token."""
    return np.column_stack([np.full(len(ones), 1 / (vocabulary + 1)), ones / max(tokens, 1), pairs / np.maximum(seen, 1)])


def _learn(counted: DataFrame, tokens: int, vocabulary: int, rounds: int) -> np.ndarray:
    """Mixture weights for each frequency class of contexts, from the deleted documents."""
    weights = np.tile([0.1, 0.5, 0.4], (CONTEXTS, 1))
    held = counted.where("deleted_tokens > 0").select("held_ones", "held_pairs")
    for _ in range(rounds):
        def expect(batches, weights=weights):
            for batch in batches:
                for row in batch.to_pylist():
                    ones, pairs = (unpack_planes(row[c]).astype(np.int64) for c in ("held_ones", "held_pairs"))
                    seen = np.concatenate([ones[-1:], ones[:-1]])  # the last token is an end, which the first follows
                    context = _context(seen)
                    shares = weights[context] * _estimates(ones, pairs, seen, tokens, vocabulary)
                    shares /= shares.sum(axis=1, keepdims=True)
                    sums = [np.bincount(context, s, CONTEXTS) for s in shares.T]
                    yield pa.RecordBatch.from_pydict({"context": np.arange(CONTEXTS), "a": sums[0], "b": sums[1], "c": sums[2]})

        sums = (held.mapInArrow(expect, "context long, a double, b double, c double").groupBy("context")
                .agg(F.sum("a"), F.sum("b"), F.sum("c")).collect())
        for context, *share in sums:
            if sum(share) > 0:
                weights[context] = np.array(share) / sum(share)
    weights[0, 2] = 0  # a context never seen has no pairs
    return weights / weights.sum(axis=1, keepdims=True)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7,
                    held_out: int = 2, deleted: int = 3, rounds: int = 8, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Log10 probability of every document's tokens: its words (A-Z lower-cased), then one end.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``. The model learns from
    all folds but ``held_out``; fold ``deleted`` teaches it the mixture weights. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``. A missing text has
    the end token alone. Other columns are ignored. An empty table gives an empty result.
    """
    blocks = text_blocks(docs, id_col, text_col)
    buckets = bucket_count(blocks, bucket_bytes)

    def send(batches):
        for _, block in each_block(batches):
            keys, place, cuts, bounds = _distinct(block, buckets)
            fold = np.repeat(_parts(block.ids, folds), np.diff(bounds))
            fold = np.concatenate([fold, fold])
            counts = {"trained": np.bincount(place[fold != held_out], minlength=len(keys)),
                      "deleted": np.bincount(place[fold == deleted], minlength=len(keys))}
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(full, pa.int32()), "block": pa.array([block.block] * len(full), pa.int64()),
                "keys": [pack_ascending(keys[cuts[b]:cuts[b + 1]]) for b in full],
                **{k: [pack_planes(v[cuts[b]:cuts[b + 1]]) for b in full] for k, v in counts.items()}})

    def look_up(batches):
        for row, block in each_block(batches):
            keys, place, cuts, bounds = _distinct(block, buckets)
            totals = {c: np.zeros(len(keys), np.int64) for c in ("trained", "deleted")}
            for answer in row["answers"]:
                for c, total in totals.items():
                    total[cuts[answer["bucket"]]:cuts[answer["bucket"] + 1]] = unpack_planes(answer[c])
            ones, pairs = np.split(totals["trained"][place], 2)
            # The end token also stands before each document's first word.
            end = ones[-1:]
            fold = np.repeat(_parts(block.ids, folds), np.diff(bounds))
            rest_ones, rest_pairs = np.split((totals["trained"] - totals["deleted"])[place], 2)
            held = fold == deleted
            yield pa.RecordBatch.from_pydict({
                "ids": [pack_bytes(block.ids)], "bounds": [pack_bytes(bounds)], "ones": [pack_planes(ones)],
                "pairs": [pack_planes(pairs)], "end": end, "vocabulary": [row["vocabulary"]],
                "tokens": [int((fold != held_out).sum())], "deleted_tokens": [int(held.sum())],
                "held_ones": [pack_planes(rest_ones[held])], "held_pairs": [pack_planes(rest_pairs[held])]})

    answers = (blocks.mapInArrow(send, "bucket int, block long, keys binary, trained binary, deleted binary")
               .groupBy("bucket").applyInPandas(_add_up, "block long, bucket int, vocabulary long, trained binary, deleted binary")
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "trained", "deleted")).alias("answers"),
                                     F.sum("vocabulary").alias("vocabulary")))
    counted = materialize(blocks.join(answers, "block").mapInArrow(
        look_up, "ids binary, bounds binary, ones binary, pairs binary, end long, vocabulary long, tokens long, "
                 "deleted_tokens long, held_ones binary, held_pairs binary"), "counted")
    tokens, held, vocabulary = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("deleted_tokens"), F.sum("vocabulary")).first())
    weights = _learn(counted, tokens - held, vocabulary, rounds)

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, bounds = (unpack_bytes(row[c], np.int64) for c in ("ids", "bounds"))
                ones, pairs = (unpack_planes(row[c]).astype(np.int64) for c in ("ones", "pairs"))
                seen = np.concatenate([[row["end"]], ones[:-1]])
                base = np.log10((ones + 1) / (tokens + vocabulary + 1))
                model = np.log10((weights[_context(seen)] * _estimates(ones, pairs, seen, tokens, vocabulary)).sum(axis=1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": document_ids(ids), "held_out": _parts(ids, folds) == held_out, "n_tokens": np.diff(bounds),
                    "n_known": np.add.reduceat((ones > 0).astype(np.int64), bounds[:-1]),
                    "train_tokens": np.full(len(ids), tokens), "base_score": np.add.reduceat(base, bounds[:-1]),
                    "score": np.add.reduceat(model, bounds[:-1])})

    return counted.select("ids", "bounds", "ones", "pairs", "end").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
