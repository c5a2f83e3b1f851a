"""Exact nearest rows among arrays in memory, with few comparisons.

A tree of axis-parallel cuts divides space into cells of about equal numbers of rows. A point is
first compared with the rows of its own cell. The k-th distance found there bounds the search:
only cells that reach within that distance can hold a nearer row, or one that ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
_PAIRS = 1 << 17  # distances computed together, few enough to stay in a core's cache


class Cells(NamedTuple):
    """A full binary tree in heap order. Rows with ``x[axis] <= cut`` go to the left child.
    ``low`` and ``high`` are the corners of every node's box; the last nodes are the cells."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        while len(node) and node[0] < len(self.axis):  # all cells are equally deep
            right = points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + right
        return node

    def within(self, points: np.ndarray, reach: np.ndarray, box: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's number and a cell that comes as near as ``reach`` to it, and into its
        ``box`` (see :func:`outside`) if there is one."""
        which, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        limit = np.square(reach) * (1 + 1e-9)  # distances are rounded
        while True:
            away = np.maximum(np.maximum(self.low[node] - points[which], points[which] - self.high[node]), 0)
            near = np.square(away).sum(axis=1) <= limit[which]
            if box is not None:
                sides = box.shape[1] // 2
                near &= ((self.high[node, :sides] >= box[which, :sides]) & (self.low[node, :sides] <= box[which, sides:])).all(axis=1)
            which, node = which[near], node[near]
            if not len(node) or node[0] >= len(self.axis):
                return which, node
            which, node = np.repeat(which, 2), np.repeat(2 * node + 1, 2)
            node[1::2] += 1


def cut_cells(sample: np.ndarray, depth: int) -> Cells:
    """Cells from a sample of points: each box is cut at the median of its widest side."""
    inner, width = (1 << depth) - 1, sample.shape[1]
    axis, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full((2 * inner + 1, width), -np.inf), np.full((2 * inner + 1, width), np.inf)
    held = {0: sample}
    for node in range(inner):
        points, left, right = held.pop(node), 2 * node + 1, 2 * node + 2
        if len(points):
            axis[node] = a = int(np.argmax(np.ptp(points, axis=0)))
            values = np.sort(points[:, a])
            # The largest value stays on the right unless all are equal.
            middle = len(values) // 2
            if values[middle] == values[-1]:
                middle = max(np.searchsorted(values, values[-1]) - 1, 0)
            cut[node] = values[middle]
        low[left], high[left], low[right], high[right] = low[node], high[node], low[node], high[node]
        high[left, axis[node]] = low[right, axis[node]] = cut[node]
        below = points[:, axis[node]] <= cut[node]
        held[left], held[right] = points[below], points[~below]
    return Cells(axis, cut, low, high)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, summed coordinate by coordinate, so
    that equal vectors give exactly equal distances."""
    out = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        away = x[:, None] - y
        away *= away
        out += away
    return out


def outside(box: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which ``rows`` lie outside each ``box``. A box holds the lower and then the upper limits of the
    first coordinates; the upper ones lie outside."""
    sides = box.shape[1] // 2
    out = np.zeros((len(box), len(rows)), bool)
    for i in range(sides):
        out |= (rows[:, i] < box[:, i, None]) | (rows[:, i] >= box[:, sides + i, None])
    return out


def _first(row: np.ndarray, col: np.ndarray, value: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries with the ``k`` smallest values of each row, in order, the smaller column on ties."""
    order = np.lexsort((col, value, row))
    row = row[order]
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return *(np.take(x, order) for x in (col, value)), order


def closest(points: np.ndarray, rows: np.ndarray, k: int, reach: np.ndarray | None = None, box: np.ndarray | None = None,
            skip: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows nearest to each point, the first ones on ties: point's number, row's number, distance.

    Rows beyond a point's ``reach`` or outside its ``box`` may be left out or don't count. ``skip``
    marks further pairs that don't count, given the numbers of some points and rows."""
    whole = np.flatnonzero(np.isfinite(rows).all(axis=1))
    cells = cut_cells(rows[whole], max(0, math.ceil(math.log2(max(len(whole), 1) / LEAF_ROWS))))
    cell = cells.of(rows[whole])
    by_cell = np.argsort(cell, kind="stable")
    held, cell = whole[by_cell], cell[by_cell]
    limit = np.full(len(points), np.inf) if reach is None else np.square(reach) * (1 + 1e-9)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def compare(which: np.ndarray, where: np.ndarray) -> None:
        order = np.argsort(where, kind="stable")
        which, where = which[order], where[order]
        for c in np.unique(where):
            near = held[slice(*np.searchsorted(cell, [c, c + 1]))]
            begin, end = np.searchsorted(where, [c, c + 1])
            step = max(1, _PAIRS // max(1, len(near)))
            for i in range(begin, end if len(near) else begin, step):
                some = which[i:min(i + step, end)]
                d = squares(points[some], rows[near])
                if box is not None:
                    d[outside(box[some], rows[near])] = np.inf
                if skip is not None:
                    d[skip(some, near)] = np.inf
                most = limit[some]
                if len(near) > k:
                    most = np.fmin(most, np.partition(d, k - 1, axis=1)[:, k - 1])
                p, r = np.nonzero((d <= most[:, None]) & (d < np.inf))
                r, d, kept = _first(p, r, d[p, r], k)
                p = p[kept]
                found.append((some[p], near[r], d))
                last = np.flatnonzero(np.bincount(p, minlength=len(some)) == k)
                limit[some[last]] = np.minimum(limit[some[last]], d[np.searchsorted(p, last, "right") - 1])

    own = cells.of(points)
    compare(np.arange(len(points)), own)
    which, where = cells.within(points, np.sqrt(limit), box)
    other = where != own[which]
    compare(which[other], where[other])
    p, r, d = (np.concatenate(x) for x in zip(*found))
    r, d, kept = _first(p, r, d, k)
    return p[kept], r, np.sqrt(d)
