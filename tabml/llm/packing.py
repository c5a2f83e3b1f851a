"""Packing of documents into few token sequences by linear grouping.

All decisions need only how many pieces have each length, and there are no more lengths than
tokens in a sequence. So the plan is made once, of the same size for any corpus:

1. Large lengths are sorted and cut into groups of equal cardinality, and rounded up to the
   largest length of their group.
2. Configurations of these few sizes fill sequences as well as they can.
3. The actual lengths take their groups' places, which frees what was rounded up.
4. Small lengths go where they fit best.

Pieces then look up their places by length and by their rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.blocks import NO_ID, document_ids, id_and_text, stream_blocks
from tabml.llm.tokens import WordEncoder
from tabml.operators.ranking import global_rank
from tabml.session import materialize


TOKEN_BLOCK = 1 << 19  # bytes of text whose words are looked up together
WINDOW = 4096  # pieces that are packed together when sequences follow an order


class Run(NamedTuple):
    """``count`` sequences that hold pieces of the same lengths."""

    lengths: tuple[int, ...]
    count: int


def _best_configuration(sizes: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill one sequence best, the largest size left among them."""
    top = next(i for i, c in enumerate(counts) if c)
    room = capacity - sizes[top]
    # came[r]: the size that was added last to fill r tokens, with the smallest index first.
    came = np.full(room + 1, -1)
    came[0] = len(sizes)
    for i, (size, count) in enumerate(zip(sizes, counts)):
        for _ in range(min(count - (i == top), room // size)):
            reach = np.flatnonzero((came[:room + 1 - size] >= 0) & (came[size:] < 0)) + size
            if not len(reach):
                break
            came[reach] = i
        if came[room] >= 0:
            break
    used = defaultdict(int, {top: 1})
    filled = int(np.flatnonzero(came >= 0)[-1])
    while filled:
        used[int(came[filled])] += 1
        filled -= sizes[came[filled]]
    return used


def _substitute(lengths: list[tuple[int, int]], times: int) -> list[tuple[int, int]]:
    """Take ``times`` pieces off a list of (length, count), as runs of equal length."""
    out = []
    while times:
        length, count = lengths.pop()
        taken = min(count, times)
        out.append((length, taken))
        times -= taken
        if count > taken:
            lengths.append((length, count - taken))
    return out


def _side_by_side(slots: list[list[tuple[int, int]]]) -> list[Run]:
    """Sequences whose slots are filled by the given runs, each as long as the others."""
    cuts = sorted({int(c) for runs in slots for c in np.cumsum([n for _, n in runs])})
    columns = [np.repeat([v for v, _ in runs], np.diff(np.searchsorted(cuts, [0, *np.cumsum([n for _, n in runs])], "left")
               + np.array([0, *[1] * len(runs)]))) for runs in slots]
    return [Run(tuple(int(c[i]) for c in columns), n) for i, n in enumerate(np.diff([0, *cuts]).tolist())]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 48, small: float = 0.125) -> list[Run]:
    """Pack pieces, given as a number for each length, into few sequences of ``capacity``."""
    large = sorted(((n, c) for n, c in counts.items() if n > capacity * small), reverse=True)
    total = sum(c for _, c in large)
    sizes: list[int] = []
    left: list[int] = []
    members: list[list[tuple[int, int]]] = []
    each = max(1, -(-total // groups))
    rest = large[::-1]
    while rest:
        own = _substitute(rest, min(each, sum(c for _, c in rest)))
        sizes.append(own[0][0])
        left.append(sum(c for _, c in own))
        members.append(own[::-1])
    runs: list[Run] = []
    while any(left):
        used = _best_configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in used.items())
        slots = [_substitute(members[i], times) for i, n in used.items() for _ in range(n)]
        for i, n in used.items():
            left[i] -= n * times
        runs += _side_by_side(slots)
    return _best_fit(runs, {n: c for n, c in counts.items() if n <= capacity * small}, capacity)


def _best_fit(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Put small pieces, the longest first, where the least room is left over."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_room[capacity - sum(run.lengths)].append(run)
    rooms = sorted(by_room)

    def put(room: int, run: Run) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append(run)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = min(left, capacity // length)
                put(capacity - fit * length, Run((length,) * fit, left // fit))
                left %= fit
                continue
            room = rooms[at]
            run = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            fit = min(room // length, left // run.count) or 1
            times = min(run.count, left)
            put(room - fit * length, Run(run.lengths + (length,) * fit, times))
            if times < run.count:
                put(room, Run(run.lengths, run.count - times))
            left -= fit * times
    return [run for held in by_room.values() for run in held]


def _places(runs: list[Run]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces ordered by length and rank: where each stretch of them begins, as a key,
    the sequence of its first piece, and the offset all its pieces have."""
    rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            rows.append((length << 40 | rank[length], sequence, offset))
            rank[length] += run.count
            offset += length
        sequence += run.count
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids cut into pieces of at most ``capacity``, with a number of their own."""
    def cut(batches):
        encoder = WordEncoder.at(tokenizer)
        for block in stream_blocks(batches, TOKEN_BLOCK):
            ids, bounds = encoder.encode(block, end)
            sizes = np.diff(bounds)
            count = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            little = ids.astype("<u4")
            crc = [zlib.crc32(little[a:a + n]) for a, n in zip((bounds[doc] + start).tolist(), length.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": document_ids(block.ids[doc]), "piece": pa.array(piece, pa.int32()), "start": start,
                "length": length, "ids_crc32": pa.array(crc, pa.int64()), "part": np.full(len(doc), block.block),
                "number": np.arange(len(doc))})

    return id_and_text(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, number long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents' tokens into as few sequences of ``capacity`` as the plan finds.

    ``tokenizer`` is the path of a tokenizers file that drops white space; each document's ids
    are followed by ``end``. Only longer documents are cut. Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``. A missing
    text has the end token alone. Rows with the same id are packed on their own. Other
    columns are ignored. An empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end, id_col, text_col), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").agg(F.count("*")).collect()}
    keys, sequences, offsets = _places(plan_sequences(counts, capacity))

    def place(batches):
        for batch in batches:
            table = batch.to_pandas()
            key = table["length"].to_numpy() << 40 | table["rank"].to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = global_rank(pieces, ["part", "number"], ["length"], unique=True)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _pack_window(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one window's pieces. Its sequences are shuffled, so that their order doesn't depend on lengths."""
    rows = rows.sort_values("rank", ignore_index=True)
    keys, sequences, offsets = _places(plan_sequences(rows["length"].value_counts().to_dict(), capacity))
    key = rows["length"].to_numpy() << 40 | rows.groupby("length").cumcount().to_numpy()
    at = np.searchsorted(keys, key, "right") - 1
    sequence = sequences[at] + key - keys[at]
    number = np.random.default_rng(0).permutation(sequence.max() + 1)
    return rows.drop(columns="rank").assign(sequence=number[sequence], offset=offsets[at])


def pack_in_order(docs: DataFrame, order: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1,
                  id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Pack documents as :func:`pack_documents` does, into sequences that follow an order.

    ``order`` has a ``position`` for every ``doc_id``; rows with the same id take the first one.
    Every ``window`` pieces in that order are packed on their own, so no document moves farther
    than that, and what holds throughout the order holds throughout the sequences. Each window
    may leave a sequence partly filled.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end, id_col, text_col), "pieces")
    places = order.groupBy(F.col("doc_id").alias("_id")).agg(F.min("position").alias("position"))
    placed = pieces.join(places, F.col("doc_id").eqNullSafe(F.col("_id")))
    ranked = global_rank(placed, ["position", "part", "number"], unique=True)
    schema = "window long, doc_id long, piece int, start long, length long, ids_crc32 long"
    packed = materialize(
        ranked.select(F.floor(F.col("rank") / window).alias("window"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
                      *pieces.columns[1:5], "rank")
        .groupBy("window").applyInPandas(lambda rows: _pack_window(rows, capacity), f"{schema}, sequence long, offset long"),
        "packed")
    # One row per window: a small table, so one task can number the windows' sequences.
    before = Window.orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (packed.groupBy("window").agg((F.max("sequence") + 1).alias("n"))
             .select("window", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return packed.join(sizes, "window").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")
