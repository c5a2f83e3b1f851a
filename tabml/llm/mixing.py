"""Interleaving of sources in target proportions by Pfair scheduling.

Documents of each source form blocks. With share w, a source's block j may run from slot
floor(j / w) and must run before slot ceil((j + 1) / w). Taking the released block with the
earliest deadline meets all deadlines, so at any point each source is less than one block
away from its share, however long the order is. Each choice depends on those before it, so
one task makes them all. It holds no more than a stretch of slots for each source.

When a source runs out, the others go on with their shares scaled up.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.ranking import global_rank
from tabml.session import keeps_only_result, materialize

STRETCH = 1024  # blocks of a source whose slots are stored in one row


def turns(weights: list[float]) -> Iterator[int]:
    """The source that has each slot, by its number, without end."""
    # Weights as they are written, so that 0.1 is a tenth, in whole numbers: these keep release
    # times and deadlines exact in orders of any length.
    exact = [Fraction(str(w)) for w in weights]
    unit = lcm(*(w.denominator for w in exact))
    shares = [int(w * unit) for w in exact]
    whole = sum(shares)
    done = [0] * len(shares)
    waiting = [(0, i) for i in range(len(shares))]
    ready: list[tuple[int, int]] = []
    for slot in count():
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(done[i] + 1) * whole // shares[i]), i))
        deadline, i = heapq.heappop(ready)
        assert slot < deadline
        done[i] += 1
        heapq.heappush(waiting, (done[i] * whole // shares[i], i))
        yield i


def schedule(blocks: dict, weights: dict) -> Iterator[tuple[str | None, int, array]]:
    """Give each of the sources' ``blocks`` (a number by source) a slot. Yields a source, the
    number of a stretch of its blocks, and their slots. Sources without a weight above 0 follow
    in equal shares when all others have run out."""
    done, slot = dict.fromkeys(blocks, 0), 0
    slots = {s: array("q") for s in blocks}
    while left := [s for s in blocks if done[s] < blocks[s]]:
        active = [s for s in left if weights.get(s, 0) > 0] or left
        for i in turns([weights.get(s, 0) or 1.0 for s in active]):
            source = active[i]
            slots[source].append(slot)
            slot += 1
            done[source] += 1
            over = done[source] == blocks[source]
            if over or done[source] % STRETCH == 0:
                yield source, (done[source] - 1) // STRETCH, slots[source]
                slots[source] = array("q")
            if over:
                break


@keeps_only_result
def mix_sources(docs: DataFrame, weights: dict | None = None, id_col: str = "doc_id", source_col: str = "source",
                block_docs: int = 16, seed: int = 0) -> DataFrame:
    """Put all documents in an order that holds the sources' target weights throughout.

    Returns one row per document: ``doc_id``, ``source``, ``block`` (its block within the
    source), ``slot`` (the block's place in the order) and ``position`` (the document's; the
    last block of a source may be short, which leaves a gap). Within a source documents are
    shuffled by ``seed``. ``weights`` are by source; without them a source weighs the square
    root of its documents. Documents without a source are a source of their own. The table
    of sources is held by the driver, so they must number thousands at most. Rows with the
    same id keep places of their own. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    ranked = global_rank(rows, ["draw", "doc_id"], ["source"])
    sizes = {r[0]: r[1] for r in ranked.groupBy("source").agg(F.count("*")).orderBy("source").collect()}
    numbers = {s: -(-n // block_docs) for s, n in sizes.items()}
    shares = weights if weights is not None else {s: n ** 0.5 for s, n in sizes.items()}

    def plan(batches):
        for _ in batches:
            for source, stretch, slots in schedule(numbers, shares):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([source], pa.string()), pa.array([stretch], pa.int64()), pa.array([slots], pa.list_(pa.int64()))],
                    names=["of", "stretch", "slots"])

    # Stored, so that its real size decides how it is joined.
    table = materialize(docs.sparkSession.range(0, 1, 1, 1).mapInArrow(plan, "of string, stretch long, slots array<long>"),
                        "schedule")
    blocks = ranked.withColumn("block", F.floor(F.col("rank") / block_docs))
    slot = F.get("slots", (F.col("block") % STRETCH).cast("int"))
    return (blocks.join(table, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("block") / STRETCH) == F.col("stretch")))
            .select("doc_id", "source", "block", slot.alias("slot"),
                    (slot * block_docs + F.col("rank") % block_docs).alias("position")))
