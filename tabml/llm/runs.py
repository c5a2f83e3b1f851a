"""Stretches of words that repeat periodically, found on a grammar of the text.

1. Re-Pair compresses the word ids: pairs of neighbouring symbols that occur twice or more in a
   document become new symbols, the more frequent pairs first. All pairs that no more frequent
   pair overlaps are replaced in the same step. What is left of a document is joined by a
   balanced tree, so that every symbol but single words has two halves.
2. The smallest symbol that holds a run has it across the boundary of its halves. There, one
   half holds two periods of it, next to the boundary. Each distinct symbol is searched once.
3. What is found is moved to every place where its symbol was made. Of runs with the same
   period, those within others are dropped: a symbol's edge cut them short.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabml.llm.anchors import ranges
from tabml.llm.blocks import document_ids, id_and_text, mix, owners, powers, stream_blocks, words

_RUNS = "array<struct<start: long, length: long, period: long>>"


class Symbols(NamedTuple):
    """Symbols of two halves, as word ranges: one place of each where it can be read, and where
    its second half begins."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _frequencies(symbols: np.ndarray, doc: np.ndarray, open_pairs: np.ndarray) -> np.ndarray:
    """How often the pair at each open position occurs in its document."""
    pair = mix(symbols[open_pairs].astype(np.uint64)) + symbols[open_pairs + 1].astype(np.uint64)
    _, place, count = np.unique(mix(pair) + mix(doc[open_pairs].astype(np.uint64)), return_inverse=True, return_counts=True)
    return count[place]


def _chosen(place: np.ndarray, priority: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those with no overlapping pair of higher priority. In a row of
    overlapping copies, every other one."""
    apart = np.diff(place) > 1
    new = np.concatenate([[True], apart | (priority[1:] != priority[:-1])])
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    last = np.concatenate([first[1:], [len(place)]]) - 1
    before = (first > 0) & (place[first] - place[first - 1] == 1) & (priority[first - 1] > priority[first])
    after = np.minimum(last + 1, len(place) - 1)
    after = (last + 1 < len(place)) & (place[after] - place[last] == 1) & (priority[after] > priority[last])
    return ~(before | after)[group] & ((np.arange(len(place)) - first[group]) % 2 == 0)


def compress(ids: np.ndarray, bounds: np.ndarray) -> tuple[list[tuple[Symbols, np.ndarray, np.ndarray]], np.ndarray]:
    """Re-Pair over documents cut at ``bounds``: for each step the new symbols, and the symbol
    number and first word of all their copies. Also where the symbols that are left begin."""
    symbols, start, doc = ids.astype(np.int64), np.arange(len(ids)), owners(bounds)
    made, known = [], int(ids.max(initial=0)) + 1
    open_pairs = np.flatnonzero(doc[1:] == doc[:-1])
    while len(open_pairs):
        count = _frequencies(symbols, doc, open_pairs)
        open_pairs, count = open_pairs[count > 1], count[count > 1]
        if not len(open_pairs):
            break
        left, right = symbols[open_pairs], symbols[open_pairs + 1]
        # Ties go by a hash of the pair, the same wherever it stands.
        tie = mix(mix(left.astype(np.uint64)) + right.astype(np.uint64)) >> np.uint64(32)
        pick = _chosen(open_pairs, count.astype(np.uint64) << np.uint64(32) | tie)
        at = open_pairs[pick]
        ends = np.append(start, len(ids))
        _, first, number = np.unique(left[pick] * known + right[pick], return_index=True, return_inverse=True)
        one = at[first]
        made.append((Symbols(start[one], start[one + 1], ends[one + 2]), number, start[at]))
        symbols[at] = known + number
        known += len(first)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        # Other pairs only become rarer, so just these can still be frequent: open ones, and new ones.
        again = np.zeros(len(symbols), bool)
        again[open_pairs] = again[at] = True
        again[np.maximum(at - 1, 0)] = True
        symbols, start, doc, again = symbols[keep], start[keep], doc[keep], again[keep]
        open_pairs = np.flatnonzero(again[:-1] & (doc[1:] == doc[:-1]))
    return made, start


def _joined(start: np.ndarray, bounds: np.ndarray) -> list[Symbols]:
    """Each document's last symbols, joined two by two until one is left."""
    cuts = np.searchsorted(start, bounds)
    first, size = cuts[owners(cuts)], np.diff(cuts)[owners(cuts)]
    place = np.arange(len(start)) - first
    edges, joined, half = np.append(start, bounds[-1]), [], 1
    while half < size.max(initial=0):
        middle = np.flatnonzero(place % (2 * half) == half)
        joined.append(Symbols(edges[middle - half], edges[middle], edges[np.minimum(middle + half, (first + size)[middle])]))
        half *= 2
    return joined


def _candidates(ids: np.ndarray, sums: np.ndarray, found: Symbols, times: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and periods for which two periods next to the middle look equal: after it for
    ``side`` 1, before it for -1."""
    room = found.end - found.middle if side > 0 else found.middle - found.start
    most = np.minimum(room // 2, (found.end - found.start) // times)
    which = np.repeat(np.arange(len(most)), most)
    period = ranges(np.ones(len(most), np.int64), most)
    near = found.middle[which] - (side < 0)
    like = ids[near] == ids[near + side * period]
    which, period = which[like], period[like]
    low = found.middle[which] - (2 * period if side < 0 else 0)
    one, two = sums[low + period] - sums[low], sums[low + 2 * period] - sums[low + period]
    same = one * powers(int(period.max(initial=0)) + 1)[0][period] == two
    return which[same], period[same]


def _extent(ids: np.ndarray, start: int, low: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch between ``start`` and ``end`` that has the period and the words from
    ``low`` on. It ends before ``low + 2 * period`` if two periods from there are not equal."""
    differ = np.flatnonzero(ids[start:end - period] != ids[start + period:end]) + start
    at = np.searchsorted(differ, low)
    return (int(differ[at - 1]) + 1 if at else start), (int(differ[at]) + period if at < len(differ) else end)


def symbol_runs(ids: np.ndarray, sums: np.ndarray, found: Symbols, least: int, times: int) -> np.ndarray:
    """Runs within each symbol that touch its middle: rows of symbol, start after the symbol's, length, period."""
    rows = []
    for side in (1, -1):
        which, periods = _candidates(ids, sums, found, times, side)
        symbol, covered = -1, 0
        for i, period in zip(which.tolist(), periods.tolist()):
            if i != symbol:
                symbol, covered = i, 0
                start, middle, end = (int(x[i]) for x in found)
            if period <= covered:  # a multiple of a smaller period of the same stretch
                continue
            low = middle if side > 0 else middle - 2 * period
            a, b = _extent(ids, start, low, end, period)
            if b < low + 2 * period:
                continue  # only the sums were equal
            covered = (b - middle if side > 0 else middle - a) - period
            if b - a >= max(least, times * period):
                rows.append((i, a - start, b - a, period))
    return np.array(rows, np.int64).reshape(-1, 4)


def find_runs(ids: np.ndarray, bounds: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """All runs in documents of word ids cut at ``bounds``: rows of start, length and period, by
    start and period. A run has the smallest period p, ``least`` words and ``times`` p words or
    more, and cannot be extended."""
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(mix(ids.astype(np.uint64)) * powers(len(ids) + 1)[0][:len(ids)], out=sums[1:])
    made, left = compress(ids, bounds)
    runs = [np.zeros((0, 3), np.int64)]
    for found, number, places in made:
        own = symbol_runs(ids, sums, found, least, times)
        if len(own):
            order = np.argsort(number, kind="stable")
            first, last = (np.searchsorted(number[order], own[:, 0], s) for s in ("left", "right"))
            copies = places[order[ranges(first, last - first)]]
            moved = np.repeat(own[:, 1:], last - first, axis=0)
            moved[:, 0] += copies
            runs.append(moved)
    for found in _joined(left, bounds):
        own = symbol_runs(ids, sums, found, least, times)
        runs.append(np.column_stack([own[:, 1] + found.start[own[:, 0]], own[:, 2:]]))
    every = np.unique(np.concatenate(runs), axis=0)
    every = every[np.lexsort((-every[:, 1], every[:, 0], every[:, 2]))]
    if not len(every):
        return every
    # By period and start, the longest first: a run within another ends no later than one before it.
    end = every[:, 0] + every[:, 1] + every[:, 2] * (len(ids) + 1)
    whole = np.concatenate([[True], end[1:] > np.maximum.accumulate(end)[:-1]])
    every = every[whole]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6,
                  times: int = 4) -> DataFrame:
    """Find stretches of words that repeat ``times`` or more in a row, and keep one period of each.

    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (``start`` in words from 0,
    ``length`` and smallest ``period``, by start and period; see :func:`find_runs`) and
    ``collapsed``, the words joined by single spaces without those after the first period of a
    run. Words are split at ASCII white space. Texts of any length are searched whole. A missing
    or empty text has no runs and collapses to nothing. Rows with the same id are searched on
    their own, other columns are ignored, and an empty table gives an empty result.
    """
    def search(batches):
        for block in stream_blocks(batches):
            begins, ends, codes, bounds = words(block)
            runs = find_runs(np.unique(codes, return_inverse=True)[1], bounds, least, times)
            covered = np.zeros(len(codes) + 1, np.int64)
            np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(covered[:-1]) == 0
            cuts = np.searchsorted(runs[:, 0], bounds)
            texts = []
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                own = block.document(i).split()
                texts.append(b" ".join(own if cuts[i] == cuts[i + 1] else [w for w, k in zip(own, keep[a:b].tolist()) if k]))
            start = runs[:, 0] - bounds[:-1][owners(cuts)]
            found = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": document_ids(block.ids), "n_words": np.diff(bounds),
                "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found),
                "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})

    return id_and_text(docs, id_col, text_col).mapInArrow(search, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")
