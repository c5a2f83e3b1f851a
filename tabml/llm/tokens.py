"""Token ids of whole blocks, with each distinct word encoded once per task process."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tabml.llm.anchors import ranges
from tabml.llm.blocks import Block, words

MOST_WORDS = 1 << 20  # distinct words remembered before the rare ones are forgotten, about 40 bytes each
_MARK = "\x01"  # stands between words that are encoded together


class WordEncoder:
    """Encodes by a tokenizer that drops white space, so that words encode independently."""

    _made: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.codes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)  # met in more blocks than one

    @classmethod
    def at(cls, path: str) -> WordEncoder:
        """This process's encoder for a tokenizer file."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _forget(self) -> None:
        """Keep the words met again since the last time, or none if they are too many."""
        keep = self.again & (self.again.sum() < MOST_WORDS // 2)
        self.ids = self.ids[ranges(self.starts[keep], self.sizes[keep])]
        self.codes, self.sizes = self.codes[keep], self.sizes[keep]
        self.starts, self.again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(self.codes), bool)

    def _encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids, one word after another, and how many each has."""
        if len(self.mark) == 1 and not any(_MARK in w for w in new):
            ids = np.array(self.tokenizer.encode_batch_fast([f" {_MARK} ".join(new)], add_special_tokens=False)[0].ids, np.uint32)
            marks = ids == self.mark[0]
            cuts = np.flatnonzero(marks)
            if len(cuts) == len(new) - 1:
                return ids[~marks], np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        own = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        return np.array([i for x in own for i in x], np.uint32), np.array([len(x) for x in own], np.int64)

    def _learn(self, block: Block, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> None:
        data = block.text.tobytes()
        new = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        parts = [self._encode_words(new[i:i + 1000]) for i in range(0, len(new), 1000)]
        sizes = np.concatenate([p[1] for p in parts])
        place = np.searchsorted(self.codes, codes)  # both are sorted
        self.codes = np.insert(self.codes, place, codes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.again = np.insert(self.again, place, False)
        self.ids = np.concatenate([self.ids, *(p[0] for p in parts)])

    def encode(self, block: Block, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents' ids, each followed by ``end``, and the documents' bounds in them."""
        starts, ends, codes, bounds = words(block)
        distinct, first, place = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.codes) + len(distinct) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.codes, distinct)
        new = np.append(self.codes, 0)[at] != distinct
        new |= at == len(self.codes)
        self.again[at[~new]] = True
        if new.any():
            self._learn(block, starts[first[new]], ends[first[new]], distinct[new])
            at = np.searchsorted(self.codes, distinct)
        at = at[place]
        sizes = self.sizes[at]
        ids = self.ids[ranges(self.starts[at], sizes)]
        cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return np.insert(ids, cuts[1:], end).astype(np.uint32), cuts + np.arange(len(cuts))
