"""Byte-level BPE: texts to token ids and back.

A text is cut by a split pattern, and each piece is encoded by itself: of all neighbouring
tokens whose joined bytes are in the vocabulary, the pair with the lowest rank is merged, the
leftmost on ties, until none is left. A segment tree over the piece's byte positions holds the
best pair of every stretch. Its root names the next merge, and a merge changes three
leaves, so a piece of n bytes takes n log n steps however long it is. Most pieces are short
words. They are merged side by side: a task puts its new words' trees into the columns of one
array, and every step merges one pair in each of them.
"""

from __future__ import annotations

import base64
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.blocks import document_ids, id_and_text, stream_blocks

# Contractions, words, numbers and other signs, each with the space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 18  # pieces whose ids a task process keeps
SHORT = 64  # bytes of the longest piece that is merged side by side with others
_NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTree:
    """The mergeable pairs of a piece, by the byte position where they begin. Every node holds
    the smallest rank below it, with its leftmost position."""

    def __init__(self, ranks: list[int | None]):
        self.leaves = 1 << max(len(ranks) - 1, 0).bit_length()
        pairs = [_NO_PAIR if r is None else r << 32 | i for i, r in enumerate(ranks)]
        self.nodes = nodes = array("q", [_NO_PAIR]) * self.leaves
        nodes.extend(pairs)
        nodes.extend([_NO_PAIR] * (self.leaves - len(pairs)))
        for i in range(self.leaves - 1, 0, -1):
            left, right = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = left if left < right else right

    def put(self, position: int, rank: int | None) -> None:
        nodes, i = self.nodes, self.leaves + position
        nodes[i] = _NO_PAIR if rank is None else rank << 32 | position
        while i > 1:
            left, right = nodes[i & ~1], nodes[i | 1]
            best = left if left < right else right
            i >>= 1
            if nodes[i] == best:
                return
            nodes[i] = best

    def best(self) -> int | None:
        """Where the next merge is, if there is one."""
        return None if self.nodes[1] == _NO_PAIR else self.nodes[1] & 0xFFFFFFFF


class Forest:
    """The pair trees of many short pieces, one in each column, with the token at every live position."""

    def __init__(self, pieces: list[bytes], leaves: int, vocabulary: Vocabulary):
        self.leaves, self.width, self.vocabulary = leaves, len(pieces), vocabulary
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        own = np.arange(leaves) < sizes[:, None]
        tokens = np.full((len(pieces), leaves), -1, np.int64)
        tokens[own] = vocabulary.single[np.frombuffer(b"".join(pieces), np.uint8)]
        tokens = np.ascontiguousarray(tokens.T)
        nodes = np.full((2 * leaves, len(pieces)), _NO_PAIR)
        for i in range(leaves - 1):
            nodes[leaves + i] = vocabulary.pairs(tokens[i], tokens[i + 1], i)
        for i in range(leaves - 1, 0, -1):
            np.minimum(nodes[2 * i], nodes[2 * i + 1], out=nodes[i])
        # Flat arrays: the value of row r in column c is at r * width + c.
        self.tokens, self.nodes, self.sizes = tokens.ravel(), nodes.ravel(), sizes
        self.after = np.repeat(np.arange(1, leaves + 1), self.width)
        self.before = np.repeat(np.arange(-1, leaves), self.width)

    def put(self, position: np.ndarray, column: np.ndarray, pair: np.ndarray | int) -> None:
        row = self.leaves + position
        self.nodes[row * self.width + column] = pair
        while row[0] > 1:  # all leaves are equally deep
            both = (row & ~1) * self.width + column
            row = row >> 1
            self.nodes[row * self.width + column] = np.minimum(self.nodes[both], self.nodes[both + self.width])

    def merge(self) -> list[bytes]:
        """Merge to the end; each piece's ids as 32-bit numbers."""
        width, tokens, pairs = self.width, self.tokens, self.vocabulary.pairs
        column = np.arange(width)
        while len(column := column[self.nodes[width + column] != _NO_PAIR]):
            best = self.nodes[width + column]
            left = best & 0xFFFFFFFF
            at = left * width + column
            right = self.after[at]
            end = self.after[right * width + column]
            tokens[at], tokens[right * width + column] = best >> 32, -1
            self.after[at], self.before[end * width + column] = end, left
            self.put(right, column, _NO_PAIR)
            last = end >= self.sizes[column]
            following = tokens[np.where(last, left, end) * width + column]
            self.put(left, column, np.where(last, _NO_PAIR, pairs(tokens[at], following, left)))
            inner = left > 0
            if inner.any():
                own, previous = column[inner], self.before[at[inner]]
                self.put(previous, own, pairs(tokens[previous * width + own], tokens[at[inner]], previous))
        by_piece = tokens.reshape(self.leaves, width).T
        live = by_piece >= 0
        data = by_piece[live].astype(np.int32).tobytes()
        cuts = np.concatenate([[0], 4 * np.cumsum(live.sum(axis=1))]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


class Vocabulary:
    """Byte strings with ranks, which are also their ids. Every single byte is among them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        made = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._keys, self._made = np.array(sorted([*made, (_NO_PAIR, 0)])).T.copy()

    def pairs(self, left: np.ndarray, right: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        """Rank and position of each pair of tokens as a tree holds them, if they can be merged."""
        keys = np.where(right < 0, -1, left << 32 | right)
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._made[at] << 32 | position, _NO_PAIR)

    def merge_long(self, piece: bytes) -> list[int]:
        """The ids of one piece of any length."""
        ranks, size = self.ranks, len(piece)
        tree = PairTree([ranks.get(piece[i:i + 2]) for i in range(size - 1)])
        # A token begins at every live position; these are its neighbours' positions.
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size))
        while (left := tree.best()) is not None:
            right = after[left]
            end = after[right]
            after[left], before[end] = end, left
            tree.put(right, None)
            tree.put(left, ranks.get(piece[left:after[end]]) if end < size else None)
            if left:
                tree.put(before[left], ranks.get(piece[before[left]:end]))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as 32-bit numbers. A piece that is a token is not merged."""
        out: list[bytes] = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = np.int32(self.ranks[piece]).tobytes()
            elif len(piece) > SHORT:
                out[i] = np.array(self.merge_long(piece), np.int32).tobytes()
            else:
                groups.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for leaves, places in groups.items():
            for i, ids in zip(places, Forest([pieces[i] for i in places], leaves, self).merge()):
                out[i] = ids
        return out


class Codec:
    """Encodes and decodes texts, and remembers the ids of pieces."""

    _made: dict[tuple[str, str], Codec] = {}

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.pieces = Vocabulary(ranks), regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    @classmethod
    def at(cls, path: str, pattern: str) -> Codec:
        """This process's codec for a vocabulary file."""
        if (path, pattern) not in cls._made:
            cls._made[path, pattern] = cls(read_ranks(path), pattern)
        return cls._made[path, pattern]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self.pieces(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self.vocabulary.merge([p.encode() for p in new])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, the token ``ids`` of the text, and ``decoded``, the bytes that they stand for.

    ``ranks`` is the path of a vocabulary file (see :func:`read_ranks`). Texts are encoded
    whole. A missing text has no ids. Rows with the same id are encoded on their own, other
    columns are ignored, and an empty table gives an empty result.
    """
    def encode(batches):
        codec = Codec.at(ranks, pattern)
        for block in stream_blocks(batches):
            ids = codec.encode([block.document(i).decode("utf-8", "replace") for i in range(len(block.ids))])
            cuts = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": document_ids(block.ids), "ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(ids))),
                "decoded": pa.array(list(map(codec.decode, ids)), pa.binary())})

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def decode_documents(encoded: DataFrame, ranks: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` for rows of token ids. Missing ids give a missing text."""
    def decode(batches):
        codec = Codec.at(ranks, SPLIT_PATTERN)
        for batch in batches:
            texts = [None if ids is None else codec.decode(np.array(ids, np.int32)).decode("utf-8", "replace")
                     for ids in (x.as_py() for x in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return (encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
            .mapInArrow(decode, "doc_id long, text string"))
