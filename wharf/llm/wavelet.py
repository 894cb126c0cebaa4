"""Suffix order and range successors over integer arrays, many queries at a time in numpy."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """The suffixes of ``symbols`` in order, and which substrings of every power-of-two length are equal.

    ``ranks[k][i]`` is where the suffixes that share their first ``2**k``
    symbols with suffix ``i`` begin in ``order``; equal ranks mean equal
    substrings.  ``sizes[k]`` holds the number of such suffixes at that place.
    Lengths stop once no substring occurs twice.  The array must end with a
    symbol that occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.ranks: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        rank = np.zeros(n, np.int32)
        slots, key = np.arange(n, dtype=np.int32), symbols[self.order]
        while len(slots):
            # suffixes in the slots are sorted by key; where it changes, another group begins
            begins = np.ones(len(slots), bool)
            begins[1:] = key[1:] != key[:-1]
            first = np.flatnonzero(begins)
            members = np.diff(np.append(first, len(slots))).astype(np.int32)
            rank[self.order[slots]] = np.repeat(slots[first], members)
            size = np.ones(n, np.int32)
            size[slots[first]] = members
            self.ranks.append(rank.copy())
            self.sizes.append(size)
            slots = slots[np.repeat(members > 1, members)]
            open_suffixes = self.order[slots]
            key = rank[open_suffixes].astype(np.int64) * n + rank[np.minimum(open_suffixes + (1 << (len(self.ranks) - 1)), n - 1)]
            by_key = np.argsort(key)
            self.order[slots], key = open_suffixes[by_key], key[by_key]

    def reach(self, a: np.ndarray, b: np.ndarray, *, back: bool = False) -> np.ndarray:
        """How many symbols from places ``a`` and ``b`` on (or before them, going ``back``) are equal."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            width = 1 << k
            if back:
                at, other = a - found - width, b - found - width
                equal = (at >= 0) & (self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(other, 0)])
            else:
                equal = self.ranks[k][a + found] == self.ranks[k][b + found]
            found += equal * width
        return found


class WaveletTree:
    """Range successors over a permutation, one stable partition by each bit, the highest first."""

    def __init__(self, values: np.ndarray):
        self.zeros: list[np.ndarray] = []
        for bit in range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one, dtype=np.int32))).astype(np.int32))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value above ``value`` among places ``low`` to ``high`` (exclusive), or -1."""
        order = np.zeros(len(low), np.int64)
        begin, end, above = low, high, value + 1
        for bit, zeros in zip(range(len(self.zeros) - 1, -1, -1), self.zeros, strict=True):
            a, b = zeros[begin], zeros[end]
            one = (above >> bit & 1).astype(bool)
            order += np.where(one, b - a, 0)
            begin, end = np.where(one, zeros[-1] + begin - a, a), np.where(one, zeros[-1] + end - b, b)
        # `order` values are not above; the successor is the next one in sorted order
        some = order < high - low
        begin, end, found = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in zip(range(len(self.zeros) - 1, -1, -1), self.zeros, strict=True):
            a, b = zeros[begin], zeros[end]
            one = order >= b - a
            found |= one.astype(np.int64) << bit
            order = np.where(one, order - (b - a), order)
            begin, end = np.where(one, zeros[-1] + begin - a, a), np.where(one, zeros[-1] + end - b, b)
            begin, end = np.where(some, begin, 0), np.where(some, end, 0)
        return np.where(some, found, -1)
