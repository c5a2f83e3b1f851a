"""Removal of byte strings that repeat across documents, by sorting suffixes.

A sparse suffix array: only suffixes at recurring anchors (see ``anchors``) are sorted,
each with the few bytes before it that belong to the same windows.

1. A bounded sample of suffixes gives splitters, which range-partition the suffixes by
   their leading bytes. A leading string so frequent that it fills several ranges is
   dealt over all of them.
2. Each bucket sorts its suffixes by multikey quicksort, over symbols of eight bytes, and
   finds for every window the smallest document id that holds it.
3. Frequent leading strings are then compared across the boundaries of their buckets:
   what no bucket has removed meets once more, and only distinct strings are left by then.
4. Each document loses the bytes covered by windows that a document with a smaller id holds.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.anchors import anchored_spans, covered, ranges, recurring_spans, with_recurring_anchors
from tabml.llm.blocks import (NO_ID, Block, bucket_count, byte_codes, document_ids, each_block, mix, pack_bytes, text_blocks,
                              unpack_bytes)
from tabml.session import materialize

BUCKET_BYTES = 16 << 20
# The sample that places the splitters: so many blocks, and so many suffixes of each.
SAMPLE_BLOCKS, SAMPLE_SUFFIXES = 64, 1000
_SPANS = "block long, ids binary, starts binary, leads binary, lengths binary, text binary"
_FIELDS = {"ids": np.int64, "starts": np.int32, "leads": np.uint8, "lengths": np.uint8, "text": np.uint8}
_SPAN_ROWS = pa.schema([("bucket", pa.int32()), ("home", pa.int32()), ("block", pa.int64()),
                        *((k, pa.binary()) for k in _FIELDS)])


def _byte_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return byte_codes(block.text), block.bounds


def multikey_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of symbols by multikey quicksort: all rows by the first symbol, then only
    rows still tied by the next one, and so on. Returns the order, and for each place in it
    the number of its group of equal rows."""
    order = np.argsort(symbols[:, 0], kind="stable")
    first = symbols[order, 0]
    group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]])) if len(order) else order
    for depth in range(1, symbols.shape[1]):
        tied = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1) if len(group) else group
        if not len(tied):
            break
        rows, runs = order[tied], group[tied]
        symbol = symbols[rows, depth]
        by = np.lexsort((symbol, runs))
        order[tied] = rows[by]
        symbol, runs = symbol[by], runs[by]
        new = np.zeros(len(group), np.int64)
        new[1:] = group[1:] != group[:-1]
        new[tied[1:]] |= (runs[1:] == runs[:-1]) & (symbol[1:] != symbol[:-1])
        group = np.cumsum(new)
    return order, group


def _symbols(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, width: int) -> np.ndarray:
    """The strings [start, start + length) as rows of big-endian eight-byte symbols, zeros behind."""
    size = -(-width // 8) * 8
    view = np.lib.stride_tricks.sliding_window_view(text, size)[starts]
    view = np.where(np.arange(size) < np.reshape(lengths, (-1, 1)), view, np.uint8(0))
    return view.view(">u8").astype(np.uint64)


def _least_id(symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row, the smallest id among the rows with equal symbols."""
    order, group = multikey_order(symbols)
    least = np.full(len(ids), NO_ID)
    np.minimum.at(least, group, ids[order])
    out = np.empty_like(ids)
    out[order] = least[group]
    return out


def find_repeats(ids: np.ndarray, leads: np.ndarray, lengths: np.ndarray, text: np.ndarray, width: int,
                 gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the given spans that a smaller id also holds, as (span, start, end) within
    spans, and which spans aren't wholly repeated."""
    limit = 2 * width - gram
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    whole = np.column_stack([leads.astype(np.uint64) << np.uint64(8) | lengths.astype(np.uint64),
                             _symbols(padded, at, lengths, limit)])
    repeated = _least_id(whole, ids) < ids
    gone = np.flatnonzero(repeated)
    found = [(gone, np.zeros(len(gone), np.int64), lengths[gone].astype(np.int64))]
    left = np.flatnonzero(~repeated)
    # Spans with the same anchor but other surroundings may still share some of their windows.
    anchor = _symbols(padded, at[left] + leads[left], gram, gram)
    order, group = multikey_order(anchor)
    least, most = np.full(len(left), NO_ID), np.zeros(len(left), np.int64) - NO_ID
    np.minimum.at(least, group, ids[left][order])
    np.maximum.at(most, group, ids[left][order])
    left = left[order[(least < most)[group]]]
    for before in range(width - gram + 1):
        start = leads[left].astype(np.int64) - before
        some = left[(start >= 0) & (start + width <= lengths[left])]
        if len(some):
            start = leads[some].astype(np.int64) - before
            again = _least_id(_symbols(padded, at[some] + start, width, width), ids[some]) < ids[some]
            found.append((some[again], start[again], start[again] + width))
    return *(np.concatenate(x) for x in zip(*found)), ~repeated


def _union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges merged where they overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([new[1:], [True]])]


def _splitters(blocks: DataFrame, buckets: int, width: int, gram: int) -> np.ndarray:
    """Leading strings that cut the corpus's anchored suffixes into ``buckets`` ranges of
    about equal size, from a sample of at most SAMPLE_BLOCKS blocks."""
    ids = [r[0] for r in blocks.select("block").orderBy(F.xxhash64("block"), "block").limit(SAMPLE_BLOCKS).collect()]

    def draw(batches):
        for _, block in each_block(batches):
            spans = anchored_spans(*_byte_tokens(block), width, gram)
            few = np.argsort(mix(spans.first.astype(np.uint64)))[:SAMPLE_SUFFIXES]
            leads = [block.text[a:a + gram].tobytes() for a in spans.anchor[few]]
            yield pa.RecordBatch.from_pydict({"lead": pa.array(leads, pa.binary())})

    drawn = blocks.where(F.col("block").isin(ids)).mapInArrow(draw, "lead binary").collect()
    leads = np.sort(np.array([bytes(r[0]) for r in drawn], dtype=f"S{gram}"))
    return leads[np.arange(1, buckets) * len(leads) // buckets] if len(leads) else leads


def _route(leads: np.ndarray, draws: np.ndarray, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each leading string, and the first bucket of those that fill several
    ranges (-1 for others)."""
    low, high = np.searchsorted(splitters, leads, "left"), np.searchsorted(splitters, leads, "right")
    several = high - low >= 2
    dealt = low + 1 + (draws % np.maximum(high - low, 1).astype(np.uint64)).astype(np.int64)
    return np.where(several, dealt, high), np.where(several, low, -1)


def _packed(spans: dict[str, np.ndarray]) -> dict[str, bytes]:
    return {k: pack_bytes(v.astype(_FIELDS[k])) for k, v in spans.items()}


def _search_bucket(rows: pd.DataFrame, width: int, gram: int) -> pd.DataFrame:
    """One bucket's spans in; out come, for each block, the ranges that a smaller id also
    holds, and of leading strings dealt over several buckets the spans that are left."""
    parts = {k: [unpack_bytes(x, t) for x in rows[k]] for k, t in _FIELDS.items()}
    of_row = np.repeat(np.arange(len(rows)), [len(x) for x in parts["ids"]])
    ids, starts, leads, lengths, text = (np.concatenate(parts[k]) for k in _FIELDS)
    span, begin, end, left = find_repeats(ids, leads, lengths, text, width, gram)
    begin, end = begin + starts[span], end + starts[span]
    order = np.argsort(of_row[span], kind="stable")
    cuts = np.searchsorted(of_row[span][order], np.arange(len(rows) + 1))
    bounds = np.searchsorted(of_row, np.arange(len(rows) + 1))
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    out = []
    for r, (block, home) in enumerate(zip(rows["block"], rows["home"])):
        mine = order[cuts[r]:cuts[r + 1]]
        if len(mine):
            a, b = _union(begin[mine], end[mine])
            out.append({"block": block, "begins": pack_bytes(a), "ends": pack_bytes(b), "bucket": -1})
        rest = bounds[r] + np.flatnonzero(left[bounds[r]:bounds[r + 1]])
        if home >= 0 and len(rest):
            out.append({"block": block, "bucket": home, **_packed({
                "ids": ids[rest], "starts": starts[rest], "leads": leads[rest], "lengths": lengths[rest],
                "text": text[ranges(at[rest], lengths[rest].astype(np.int64))]})})
    columns = ["block", "begins", "ends", "bucket", *_FIELDS]
    return pd.DataFrame(out, columns=columns).astype({"block": "int64", "bucket": "int32"}).astype(object).where(
        lambda x: x.notna(), None)


def _cut(row: dict, block: Block) -> pa.RecordBatch:
    """The documents of a block without the ranges found in them."""
    found = row["found"] or []
    pairs = [(unpack_bytes(x["begins"], np.int64), unpack_bytes(x["ends"], np.int64)) for x in found]
    gone = (covered(len(block.text), *(np.concatenate(x) for x in zip(*pairs))) if pairs
            else np.zeros(len(block.text), bool))
    sizes = np.diff(block.bounds)
    sums = np.concatenate([[0], np.cumsum(gone)])
    first = gone & ~np.concatenate([[False], gone[:-1]])
    edges = block.bounds[:-1][sizes > 0]
    first[edges] = gone[edges]
    runs = np.concatenate([[0], np.cumsum(first)])
    kept = [block.text[a:b][~gone[a:b]].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
    return pa.RecordBatch.from_pydict({
        "doc_id": document_ids(block.ids), "n_bytes": sizes,
        "n_removed": sums[block.bounds[1:]] - sums[block.bounds[:-1]],
        "n_spans": runs[block.bounds[1:]] - runs[block.bounds[:-1]],
        "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary())})


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50,
                          gram: int = 24, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts in a document
    with a smaller id. Strings are judged on the input and never cross documents.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed), ``kept_sha256`` and ``kept`` (the bytes left; a cut may fall inside a
    character). A missing text is empty. Documents with equal ids don't repeat each other;
    one without an id counts as the last. Other columns are ignored. An empty table gives
    an empty result. One task answers for ``bucket_bytes`` of text; larger buckets suit
    larger executors. ``width`` is at most 127.
    """
    blocks = text_blocks(docs, id_col, text_col)
    buckets = bucket_count(blocks, bucket_bytes)
    splitters = _splitters(blocks, buckets, width, gram)

    def send(batches):
        for row, block in each_block(batches):
            _, spans, _ = recurring_spans(row, block, _byte_tokens, width, gram)
            if not len(spans.first):
                continue
            lengths = spans.last + width - spans.first
            owner = np.searchsorted(block.bounds, spans.first, "right") - 1
            lead = np.lib.stride_tricks.sliding_window_view(block.text, gram)[spans.anchor]
            bucket, home = _route(np.ascontiguousarray(lead).view(f"S{gram}")[:, 0],
                                  mix(spans.first.astype(np.uint64) + np.uint64(block.block)), splitters)
            order = np.lexsort((home, bucket))
            changed = (np.diff(bucket[order]) != 0) | (np.diff(home[order]) != 0)
            rows = []
            for some in np.split(order, np.flatnonzero(changed) + 1):
                rows.append({"bucket": int(bucket[some[0]]), "home": int(home[some[0]]), "block": block.block,
                             **_packed({"ids": block.ids[owner[some]], "starts": spans.first[some],
                                        "leads": spans.anchor[some] - spans.first[some], "lengths": lengths[some],
                                        "text": block.text[ranges(spans.first[some], lengths[some])]})})
            yield pa.RecordBatch.from_pylist(rows, schema=_SPAN_ROWS)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _search_bucket(rows, width, gram)

    spans = (with_recurring_anchors(blocks, _byte_tokens, width, gram, bucket_bytes)
             .mapInArrow(send, f"bucket int, home int, {_SPANS}"))
    schema = "block long, begins binary, ends binary, bucket int, " + _SPANS.partition(", ")[2]
    inside = materialize(spans.groupBy("bucket").applyInPandas(search, schema), "repeats")
    across = (inside.where("bucket >= 0").withColumn("home", F.lit(-1)).groupBy("bucket").applyInPandas(search, schema))
    found = (inside.where("begins is not null").select("block", "begins", "ends")
             .unionByName(across.select("block", "begins", "ends"))
             .groupBy("block").agg(F.collect_list(F.struct("begins", "ends")).alias("found")))

    def cut(batches):
        for row, block in each_block(batches):
            yield _cut(row, block)

    return blocks.join(found, "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
