"""Reversible line deduplication.

A :class:`LineIndex` knows in how many documents each line stands. It is cut into shards by
line. Each shard keeps an exact table of reference counts and a cuckoo filter of its common
lines. Documents can be added and taken out again: their lines' counts go up or down, and
lines that become common, or cease to be, enter or leave the filter. To screen documents,
their lines are tested against the shards' filters, and those that pass are looked up in the
exact table.

Lines are known by a 64-bit code of their key: the line without white space at its ends,
with A-Z lower-cased.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabml.llm.blocks import (LOWER, Block, bucket_count, document_ids, each_block, owners, pack_bytes, stripped,
                              text_blocks, text_codes, unpack_bytes)
from tabml.llm.blocks import lines as line_ranges
from tabml.llm.cuckoo import CuckooFilter
from tabml.session import materialize

SHARD_BYTES = 32 << 20
_STATE = "shard int, codes binary, counts binary, filter binary"
_SCREENED = "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept string"


class LineIndex(NamedTuple):
    """``state``: one row per shard. A line is common from ``min_docs`` documents on, if its
    key has ``min_chars`` characters or more."""

    state: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def _keys(block: Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line ranges, documents' bounds in them, each line's code, and which lines count at all."""
    starts, ends, bounds = line_ranges(block)
    begin, end = stripped(block.text, starts, ends)
    characters = np.concatenate([[0], np.cumsum((block.text & 0xC0) != 0x80)])
    codes = text_codes(LOWER[block.text], begin, end)
    return starts, ends, bounds, codes, characters[end] - characters[begin] >= max(1, min_chars)


def _by_shard(codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes ordered by shard, and the shards' bounds. Codes in order are in shard order."""
    codes = np.unique(codes)
    shard = ((codes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    return codes, np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))


def _references(blocks: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """For each block and shard: the lines' codes, and in how many of the documents each stands."""

    def count(batches):
        for _, block in each_block(batches):
            _, _, bounds, codes, counts = _keys(block, min_chars)
            doc = owners(bounds)[counts]
            order = np.lexsort((doc, codes[counts]))
            code, doc = codes[counts][order], doc[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
            found, n = np.unique(code[new], return_counts=True)
            _, cuts = _by_shard(found, shards)
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(full, pa.int32()), "block": pa.array([block.block] * len(full), pa.int64()),
                "codes": pa.array([pack_bytes(found[cuts[s]:cuts[s + 1]]) for s in full], pa.binary()),
                "counts": pa.array([pack_bytes(n[cuts[s]:cuts[s + 1]].astype(np.int64)) for s in full], pa.binary())})

    return blocks.mapInArrow(count, "shard int, block long, codes binary, counts binary")


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    codes = [np.zeros(0, np.uint64), *(unpack_bytes(x, np.uint64) for x in rows["codes"])]
    counts = [np.zeros(0, np.int64), *(unpack_bytes(x, np.int64) for x in rows["counts"])]
    return np.concatenate(codes), np.concatenate(counts)


def change_shard(old: pd.DataFrame, changes: pd.DataFrame, sign: int, min_docs: int) -> pd.DataFrame:
    """A shard's state after the lines of ``changes`` were added (1) or taken out (-1)."""
    shard = int((changes if len(changes) else old)["shard"].iloc[0])
    before, had = _arrays(old)
    codes, delta = _arrays(changes)
    every, place = np.unique(np.concatenate([before, codes]), return_inverse=True)
    was, now = np.zeros(len(every), np.int64), np.zeros(len(every), np.int64)
    was[place[:len(before)]] = had
    np.add.at(now, place[len(before):], sign * delta)
    now += was
    if (now < 0).any():
        raise ValueError("documents were taken out that the index doesn't hold")
    enter, leave = every[(was < min_docs) & (now >= min_docs)], every[(was >= min_docs) & (now < min_docs)]
    if len(old):
        slots = unpack_bytes(old["filter"].iloc[0], np.uint16).reshape(-1, 4).copy()
        common = CuckooFilter(slots)
        for code in leave:
            common.delete(code)
        if not all(common.insert(code) for code in enter):
            common = CuckooFilter.of(every[now >= min_docs])
    else:
        common = CuckooFilter.of(enter)
    held = now > 0
    return pd.DataFrame({"shard": [shard], "codes": [pack_bytes(every[held])], "counts": [pack_bytes(now[held])],
                         "filter": [pack_bytes(common.slots.ravel())]})


def _changed(index: LineIndex, references: DataFrame, sign: int) -> LineIndex:
    min_docs = index.min_docs

    def change(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        return change_shard(old, changes, sign, min_docs)

    state = index.state.groupBy("shard").cogroup(references.groupBy("shard")).applyInPandas(change, _STATE)
    return index._replace(state=materialize(state, "lines"))


def empty_index(docs: DataFrame, shards: int, min_docs: int = 10, min_chars: int = 1) -> LineIndex:
    return LineIndex(docs.sparkSession.createDataFrame([], _STATE), shards, min_docs, min_chars)


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with the lines of ``docs``."""
    return _changed(index, _references(text_blocks(docs, id_col, text_col), index.shards, index.min_chars), 1)


def remove_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index as if ``docs``, which were added earlier, had never been."""
    return _changed(index, _references(text_blocks(docs, id_col, text_col), index.shards, index.min_chars), -1)


def common_lines(state: pd.DataFrame, asked: pd.DataFrame, min_docs: int) -> pd.DataFrame:
    """For each block that asks, the codes of its lines that are common."""
    if not len(state) or not len(asked):
        return pd.DataFrame({"block": pd.Series(dtype="int64"), "codes": pd.Series(dtype=object)})
    codes, counts = _arrays(state)
    common = CuckooFilter(unpack_bytes(state["filter"].iloc[0], np.uint16).reshape(-1, 4))
    answers = []
    for wanted in asked["codes"]:
        wanted = unpack_bytes(wanted, np.uint64)
        wanted = wanted[common.contains(wanted)]
        place = np.minimum(np.searchsorted(codes, wanted), max(len(codes) - 1, 0))
        sure = (codes[place] == wanted) & (counts[place] >= min_docs) if len(codes) else np.zeros(0, bool)
        answers.append(pack_bytes(wanted[sure]))
    return pd.DataFrame({"block": asked["block"], "codes": answers})


def _without(row: dict, block: Block, min_chars: int) -> pa.RecordBatch:
    starts, ends, bounds, codes, counts = _keys(block, min_chars)
    common = np.concatenate([np.zeros(0, np.uint64), *(unpack_bytes(x, np.uint64) for x in row["common"] or [])])
    drop = counts & np.isin(codes, common)
    dropped = np.concatenate([[0], np.cumsum(drop)])[bounds]
    kept = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if dropped[i] == dropped[i + 1]:
            kept.append(block.document(i))
        else:
            kept.append(b"\n".join(block.text[starts[j]:ends[j]].tobytes() for j in range(a, b) if not drop[j]))
    texts = pa.array(kept, pa.binary()).cast(pa.string())
    if block.rest:
        return pa.RecordBatch.from_pydict({"rest": block.rest.combine_chunks().column(0).chunk(0), "kept": texts})
    return pa.RecordBatch.from_pydict({
        "doc_id": document_ids(block.ids), "n_lines": np.diff(bounds), "n_dropped": np.diff(dropped),
        "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": texts})


def _screened(index: LineIndex, blocks: DataFrame, references: DataFrame, schema: StructType | str = _SCREENED) -> DataFrame:
    min_docs, min_chars = index.min_docs, index.min_chars

    def answer(state: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return common_lines(state, asked, min_docs)

    common = (index.state.groupBy("shard").cogroup(references.groupBy("shard"))
              .applyInPandas(answer, "block long, codes binary")
              .groupBy("block").agg(F.collect_list("codes").alias("common")))

    def cut(batches):
        for row, block in each_block(batches):
            yield _without(row, block, min_chars)

    return blocks.join(common, "block", "left").mapInArrow(cut, schema)


def screen_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that are common in the index; see :func:`drop_common_lines`."""
    blocks = text_blocks(docs, id_col, text_col)
    return _screened(index, blocks, _references(blocks, index.shards, index.min_chars))


def _own_index(blocks: DataFrame, min_docs: int, min_chars: int, shard_bytes: int) -> tuple[LineIndex, DataFrame, DataFrame]:
    """An index of just these blocks, the blocks, and their lines."""
    index = empty_index(blocks, bucket_count(blocks, shard_bytes), min_docs, min_chars)
    references = materialize(_references(blocks, index.shards, min_chars), "references")
    return _changed(index, references, 1), blocks, references


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                      min_chars: int = 1, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Drop every line whose key stands in ``min_docs`` documents or more, in all of them.

    Returns one row per document: ``doc_id``, ``n_lines`` (before dropping), ``n_dropped``,
    ``kept_sha256`` and ``kept`` (the other lines, joined by line breaks). A missing or empty
    text is one empty line, which stays. Each row counts as a document, whatever its id.
    Other columns are ignored. An empty table gives an empty result.
    """
    return _screened(*_own_index(text_blocks(docs, id_col, text_col), min_docs, min_chars, shard_bytes))


def cut_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                     min_chars: int = 1, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The rows of ``docs`` without the lines that :func:`drop_common_lines` drops from their texts.

    The other columns travel with the text, so rows need no id to stay whole. A missing text
    becomes an empty one."""
    schema = StructType().add("rest", docs.drop(text_col).schema).add("kept", StringType())
    blocks = text_blocks(docs, id_col, text_col, rest=True)
    cut = _screened(*_own_index(blocks, min_docs, min_chars, shard_bytes), schema)
    return cut.select(*[F.col("kept").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns])
