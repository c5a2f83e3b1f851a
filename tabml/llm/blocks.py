"""Documents packed into blocks, and the array arithmetic over a block's text.

Operators that look at every word or byte of a corpus would drown in per-token
rows. They work on blocks instead: a stored table whose rows each hold about two
megabytes of whole documents. A task turns a block into NumPy arrays, sends what
other tasks must see as packed arrays (one row per block and bucket), and joins the
answers back by block id. The number of buckets follows the size of the input, so a
bucket always fits in a task.
"""

from __future__ import annotations

import ctypes
import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.session import materialize

BLOCK_BYTES = 2 << 20
SHORT_TEXT = 32  # bytes up to which a text's code is a sum of powers
# Stands for a missing document id inside blocks; it sorts after every other id.
NO_ID = np.iinfo(np.int64).max

BLOCK_SCHEMA = "block long, n_docs long, n_bytes long, ids binary, sizes binary, text binary, rest binary"

# White space that separates words, as the class [\x20\x09-\x0D].
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Maps A-Z to a-z and leaves every other byte; safe on UTF-8, whose longer
# sequences hold no ASCII bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=7)


def pack_bytes(array: np.ndarray) -> bytes:
    """An array's values, compressed; whole numbers take no more bytes than the largest needs."""
    if array.dtype.itemsize > 1 and array.size and array.min() >= 0:
        array = array.astype(np.min_scalar_type(int(array.max())))
    head = array.size.to_bytes(8, "little") + bytes([array.dtype.itemsize])
    return head + _codec().compress(np.ascontiguousarray(array).tobytes() or b"\0", asbytes=True)


def unpack_bytes(data: bytes, dtype) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), data[8]
    raw = _codec().decompress(memoryview(data)[9:], max(1, size * width), asbytes=True)
    if width == np.dtype(dtype).itemsize:
        return np.frombuffer(raw, dtype, size)
    return np.frombuffer(raw, f"u{width}", size).astype(dtype)


def pack_planes(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, most of them small beside the largest. Bytes of like weight lie
    side by side, so that those that are mostly zero take no room."""
    return pack_bytes(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.ravel())


def unpack_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack_bytes(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending whole numbers, by the differences between them."""
    return pack_planes(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_planes(data), dtype=np.uint64)


def release_memory() -> None:
    """Give memory that is no longer used back to the system. Spark keeps a task's Python process
    for later tasks, and it would otherwise hold its largest need until then."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Block:
    """Whole documents of one block: ``ids``, and ``text`` cut at ``bounds``. ``rest`` has the
    other columns of each document, if they came along."""

    def __init__(self, block: int, ids: np.ndarray, sizes: np.ndarray, text: np.ndarray, rest: pa.Table | None = None):
        self.block, self.ids, self.text, self.rest = block, ids, text, rest
        self.bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    @classmethod
    def of_row(cls, row: dict) -> Block:
        return cls(row["block"], unpack_bytes(row["ids"], np.int64), unpack_bytes(row["sizes"], np.int64),
                   unpack_bytes(row["text"], np.uint8), pa.ipc.open_stream(row["rest"]).read_all() if row["rest"] else None)

    def document(self, i: int) -> bytes:
        return self.text[self.bounds[i]:self.bounds[i + 1]].tobytes()


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, sizes and the joined bytes of a batch of (id, text) rows; a missing text is empty."""
    ids = batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return ids, np.diff(bounds), joined[bounds[0]:bounds[-1]]


def _joined(number: int, held: list[tuple]) -> Block:
    *arrays, rest = zip(*held)
    return Block(number, *(np.concatenate(x) for x in arrays), pa.Table.from_batches(rest) if rest[0] else None)


def _stream(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression=_codec())) as writer:
        writer.write_table(table.combine_chunks())
    return out.getvalue().to_pybytes()


def stream_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of the (id, text) rows of one task, in order. A column ``rest`` comes along."""
    first, made, size = TaskContext.get().partitionId() << 33, 0, 0
    held: list[tuple] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sizes, text = _texts(batch)
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(ids):
            before = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, before + block_bytes - size, "right")))
            rest = batch.select([2]).take(pa.array(np.arange(begin, stop))) if batch.num_columns > 2 else None
            held.append((ids[begin:stop].copy(), sizes[begin:stop], text[before:ends[stop - 1]].copy(), rest))
            size += int(ends[stop - 1] - before)
            begin = stop
            if size >= block_bytes * 3 // 4:
                yield _joined(first + made, held)
                made, size = made + 1, 0
                held.clear()
    if held:
        yield _joined(first + made, held)
        held.clear()
    release_memory()


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in stream_blocks(batches):
        yield pa.RecordBatch.from_pydict({
            "block": [b.block], "n_docs": [len(b.ids)], "n_bytes": [len(b.text)], "ids": [pack_bytes(b.ids)],
            "sizes": [pack_bytes(np.diff(b.bounds))], "text": [pack_bytes(b.text)],
            "rest": pa.array([_stream(b.rest) if b.rest else None], pa.binary())})


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *more)


def text_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rest: bool = False) -> DataFrame:
    """Store ``docs`` as blocks of whole documents below the shared checkpoint folder, with all
    other columns if ``rest``."""
    more = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest")] if rest else []
    return materialize(id_and_text(docs, id_col, text_col, *more).mapInArrow(_pack, BLOCK_SCHEMA), "blocks")


def bucket_count(blocks: DataFrame, bytes_per_bucket: int) -> int:
    """How many buckets spread the corpus so that each answers for ``bytes_per_bucket`` of text."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(total / bytes_per_bucket))


def each_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    """The rows of a block table, one at a time, each with its unpacked block."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Block.of_row(row)
    release_memory()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_BASE, _INVERSE)):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            _powers[i] = np.multiply.accumulate(step)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Content hash of each token range [start, end) of ``codes``: equal token
    sequences hash alike wherever they stand."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Content hash of every run of ``width`` tokens."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    return range_hashes(codes, slice(0, len(codes) - width + 1), slice(width, None))


def byte_codes(text: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[text]


def text_codes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit content code of each byte range [start, end) of ``text``.

    Sums of powers modulo 2**64 cannot tell apart some long texts whatever the base, and lose
    bits on shorter ones of that kind. So texts of more than SHORT_TEXT bytes are digested."""
    codes = range_hashes(byte_codes(text), starts, ends)
    long = np.flatnonzero(ends - starts > SHORT_TEXT)
    if len(long):
        data, digest = memoryview(np.ascontiguousarray(text)), hashlib.blake2b
        codes[long] = np.frombuffer(b"".join([digest(data[a:b], digest_size=8).digest() for a, b in zip(
            starts[long].tolist(), ends[long].tolist())]), np.uint64)
    return codes


def words(block: Block, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit code of every word of a block, and where each
    document's words begin (one bound more than documents)."""
    text = LOWER[block.text] if lower else block.text
    inside = ~IS_SPACE[text]
    before = np.concatenate([[False], inside[:-1]])
    edges = block.bounds[1:-1]
    before[edges[edges < len(text)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, text_codes(text, starts, ends), np.searchsorted(starts, block.bounds)


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line of a block, and where each document's lines begin.
    An empty document has one empty line."""
    breaks = np.flatnonzero(block.text == 10)
    starts = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([block.bounds[1:], breaks]))
    count = np.diff(np.searchsorted(breaks, block.bounds)) + 1
    return starts, ends, np.concatenate([[0], np.cumsum(count)])


def stripped(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges without white space at either end; a blank range becomes empty."""
    solid = np.concatenate([np.flatnonzero(~IS_SPACE[text]), [len(text)]])
    begin = np.minimum(solid[np.searchsorted(solid[:-1], starts)], ends)
    last = np.searchsorted(solid[:-1], ends) - 1
    return begin, np.maximum(np.where(last >= 0, solid[last] + 1, 0), begin)


def document_ids(ids: np.ndarray) -> pa.Array:
    """Ids as a column, missing again where they were missing."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The document number of every position between the bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
