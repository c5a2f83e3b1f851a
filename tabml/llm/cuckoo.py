"""A cuckoo filter over 64-bit keys: approximate membership with deletion.

Each key leaves a 16-bit fingerprint in one of two buckets of four slots. A member is
always found; another key is taken for one in about 1 of 8,000 cases.
"""

from __future__ import annotations

import numpy as np

from tabml.llm.blocks import mix

SLOTS = 4


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        """``slots``: fingerprints by bucket, a power of two of them; 0 marks a free slot."""
        self.slots = slots

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with room to spare that holds ``keys``."""
        size = 1
        while size * SLOTS * 0.8 < len(keys) + 1:
            size *= 2
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if all(made.insert(k) for k in keys):
                return made
            size *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.slots) - 1)
        prints = (keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = mix(keys) & mask
        return prints.astype(np.uint16), first, first ^ (mix(prints) & mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)

    def insert(self, key: int) -> bool:
        """Add a key once; False when no place can be freed, which asks for a larger filter."""
        prints, first, second = self._places(np.array([key], np.uint64))
        mark, here = prints[0], int(first[0])
        for bucket in (here, int(second[0])):
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = mark
                return True
        mask = np.uint64(len(self.slots) - 1)
        for kick in range(500):
            slot = kick % SLOTS
            mark, self.slots[here, slot] = self.slots[here, slot], mark
            here ^= int(mix(np.array([mark], np.uint64))[0] & mask)
            free = np.flatnonzero(self.slots[here] == 0)
            if len(free):
                self.slots[here, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> None:
        """Remove one fingerprint of a key that was inserted."""
        prints, first, second = self._places(np.array([key], np.uint64))
        for bucket in (int(first[0]), int(second[0])):
            held = np.flatnonzero(self.slots[bucket] == prints[0])
            if len(held):
                self.slots[bucket, held[0]] = 0
                return
