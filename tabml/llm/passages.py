"""Removal of passages that repeat across documents, located by phrase automata.

1. Anchors that recur across the corpus (see ``anchors``) mark where passages may repeat.
   The words around each go to the shard of their anchor.
2. A shard confirms which passages recur, word for word, and notes the smallest document id
   that holds each. It compiles them into an Aho-Corasick automaton over its words.
3. The shard streams what documents hold there through its automaton, which locates every
   occurrence. Those in a document with a larger id are removed.

A passage so frequent that one shard would meet too many copies is first dealt over all
shards; the one copy that each leaves then meets in the passage's own shard.
"""

from __future__ import annotations

import hashlib
import sys
from itertools import compress, groupby

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.anchors import covered, ranges, recurring_spans, with_recurring_anchors
from tabml.llm.blocks import (Block, document_ids, each_block, mix, pack_bytes, text_blocks,
                              unpack_bytes, words)
from tabml.session import materialize

SHARD_BYTES = 16 << 20
_FIELDS = {"ids": np.int64, "starts": np.int32, "leads": np.int32, "sizes": np.int32, "text": np.uint8}
_ROWS = pa.schema([("shard", pa.int32()), ("home", pa.int32()), ("block", pa.int64()),
                   *((k, pa.binary()) for k in _FIELDS)])
_FOUND = ("block long, begins binary, ends binary, shard int, ids binary, starts binary, leads binary, "
          "sizes binary, text binary")


def _word_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    _, _, codes, bounds = words(block)
    return codes, bounds


def confirm(spans: list, ids: list[int], leads: list[int], width: int, gram: int) -> dict:
    """Recurring passages among the spans, each with the smallest id that holds its windows.

    Spans with one anchor and the same words are one passage. Where an anchor has other
    surroundings too, windows are compared one by one, and neighbours that recur in the same
    document make one passage."""
    held: dict = {}
    for span, doc, lead in zip(spans, ids, leads):
        same = held.setdefault(span[lead:lead + gram], {})
        least, most = same.get(span, (doc, doc))
        same[span] = min(least, doc), max(most, doc)
    passages: dict = {}
    for same in held.values():
        if len(same) == 1:
            passages.update((span, least) for span, (least, most) in same.items() if least < most)
            continue
        windows: dict = {}
        for span, (least, most) in same.items():
            for i in range(len(span) - width + 1):
                a, b = windows.get(span[i:i + width], (least, most))
                windows[span[i:i + width]] = min(a, least), max(b, most)
        for span in same:
            first = [a if a < b else None for a, b in (windows[span[i:i + width]] for i in range(len(span) - width + 1))]
            begin = 0
            for source, run in groupby(first):
                end = begin + len(list(run))
                if source is not None:
                    passages[span[begin:end - 1 + width]] = source
                begin = end
    return passages


def locate(passages: dict, spans: list, ids: list[int]) -> list[tuple[int, int, int]]:
    """Occurrences of the passages in spans of later documents, as (span, first word, end)."""
    if not passages:
        return []
    kind = ahocorasick.KEY_STRING if isinstance(spans[0], str) else ahocorasick.KEY_SEQUENCE
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, kind)
    for passage, first in passages.items():
        automaton.add_word(passage, (len(passage), first))
    automaton.make_automaton()
    return [(i, end + 1 - size, end + 1) for i, (span, doc) in enumerate(zip(spans, ids))
            for end, (size, first) in automaton.iter(span) if first < doc]


def _spell(spans: list[list[int]], vocabulary: int) -> list:
    """Spans as strings with one character for each word, or as tuples if there are more words
    than characters."""
    return [("".join(map(chr, s)) if vocabulary <= sys.maxunicode else tuple(s)) for s in spans]


def _search_shard(rows: pd.DataFrame, width: int, gram: int) -> pd.DataFrame:
    """One shard's spans in; out come, for each block, the word ranges to remove, and of
    passages dealt over all shards the spans that are left."""
    number: dict[bytes, int] = {}
    spans, ids, leads, where = [], [], [], []
    parts = [{k: unpack_bytes(x, t) for k, x, t in zip(_FIELDS, row, _FIELDS.values())}
             for row in rows[list(_FIELDS)].itertuples(index=False)]
    for r, part in enumerate(parts):
        text, ends = part["text"].tobytes(), np.cumsum(part["sizes"]).tolist()
        for a, b in zip([0, *ends], ends):
            spans.append([number.setdefault(w, len(number)) for w in text[a:b].split()])
        ids += part["ids"].tolist()
        leads += part["leads"].tolist()
        where += [r] * len(ends)
    spans = _spell(spans, len(number))
    hits = np.array(locate(confirm(spans, ids, leads, width, gram), spans, ids), np.int64).reshape(-1, 3)
    of_row = np.array(where, np.int64)
    bounds = np.searchsorted(of_row, np.arange(len(rows) + 1))
    cuts = np.searchsorted(hits[:, 0], bounds)
    whole = np.zeros(len(spans), bool)
    whole[hits[hits[:, 2] - hits[:, 1] == np.array([len(s) for s in spans], np.int64)[hits[:, 0]], 0]] = True
    out = []
    for r, (block, home) in enumerate(zip(rows["block"], rows["home"])):
        mine = hits[cuts[r]:cuts[r + 1]]
        if len(mine):
            start = parts[r]["starts"][mine[:, 0] - bounds[r]].astype(np.int64)
            out.append({"block": block, "begins": pack_bytes(start + mine[:, 1]),
                        "ends": pack_bytes(start + mine[:, 2]), "shard": -1})
        rest = np.flatnonzero(~whole[bounds[r]:bounds[r + 1]])
        if home >= 0 and len(rest):
            part, sizes = parts[r], parts[r]["sizes"].astype(np.int64)
            kept = {k: part[k][rest] for k in ("ids", "starts", "leads", "sizes")}
            kept["text"] = part["text"][ranges((np.cumsum(sizes) - sizes)[rest], sizes[rest])]
            out.append({"block": block, "shard": home, **{k: pack_bytes(v) for k, v in kept.items()}})
    frame = pd.DataFrame(out, columns=["block", "begins", "ends", "shard", *_FIELDS])
    return frame.astype(object).where(frame.notna(), None)


def _cut(row: dict, block: Block) -> pa.RecordBatch:
    """The documents of a block without the words found in them, joined by single spaces."""
    bounds = words(block)[3]
    gone = np.zeros(bounds[-1], bool)
    for found in row["found"] or []:
        gone |= covered(len(gone), unpack_bytes(found["begins"], np.int64), unpack_bytes(found["ends"], np.int64))
    kept = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = block.document(i).split()
        kept.append(b" ".join(compress(own, (~gone[a:b]).tolist()) if gone[a:b].any() else own))
    sums = np.concatenate([[0], np.cumsum(gone)])
    return pa.RecordBatch.from_pydict({
        "doc_id": document_ids(block.ids), "n_words": np.diff(bounds), "n_removed": np.diff(sums[bounds]),
        "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
        "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50,
                           gram: int = 8, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every word covered by a run of ``width`` words that also starts in a document
    with a smaller id. Runs are judged on the input and never cross documents.

    Words are separated by ASCII white space and compared as they are. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` (the words
    left, joined by single spaces). A missing text has no words. Documents with equal ids
    don't repeat each other; one without an id counts as the last. Other columns are
    ignored. An empty table gives an empty result.
    """
    blocks = text_blocks(docs, id_col, text_col)
    flagged = with_recurring_anchors(blocks, _word_tokens, width, gram, shard_bytes)

    def send(batches):
        for row, block in each_block(batches):
            begins, ends, _, _ = words(block)
            bounds, spans, frequent = recurring_spans(row, block, _word_tokens, width, gram)
            if not len(spans.first):
                continue
            shards = np.uint64(row["buckets"])
            own = ((spans.prints >> np.uint64(32)) * shards >> np.uint64(32)).astype(np.int64)
            dealt = (mix(spans.prints + np.uint64(block.block)) % shards).astype(np.int64)
            shard, home = np.where(frequent, dealt, own), np.where(frequent, own, -1)
            start = begins[spans.first]
            sizes = ends[spans.last + width - 1] - start
            ids = block.ids[np.searchsorted(bounds, spans.first, "right") - 1]
            order = np.lexsort((home, shard))
            changed = (np.diff(shard[order]) != 0) | (np.diff(home[order]) != 0)
            rows = []
            for some in np.split(order, np.flatnonzero(changed) + 1):
                fields = {"ids": ids[some], "starts": spans.first[some], "leads": (spans.anchor - spans.first)[some],
                          "sizes": sizes[some], "text": block.text[ranges(start[some], sizes[some])]}
                rows.append({"shard": int(shard[some[0]]), "home": int(home[some[0]]), "block": block.block,
                             **{k: pack_bytes(v.astype(_FIELDS[k])) for k, v in fields.items()}})
            yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(rows, width, gram)

    spans = flagged.mapInArrow(send, "shard int, home int, " + _FOUND.replace("begins binary, ends binary, shard int, ", ""))
    inside = materialize(spans.groupBy("shard").applyInPandas(search, _FOUND), "passages")
    across = inside.where("shard >= 0").withColumn("home", F.lit(-1)).groupBy("shard").applyInPandas(search, _FOUND)
    found = (inside.where("begins is not null").select("block", "begins", "ends")
             .unionByName(across.select("block", "begins", "ends"))
             .groupBy("block").agg(F.collect_list(F.struct("begins", "ends")).alias("found")))

    def cut(batches):
        for row, block in each_block(batches):
            yield _cut(row, block)

    return blocks.join(found, "block", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
