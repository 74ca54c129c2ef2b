"""Suffix order and longest previous factors of one block of text."""

from __future__ import annotations

import numpy as np


class Suffixes:
    """The suffixes of a block of bytes, ranked by their first ``depth`` bytes
    or more.  Ranks are found by doubling: from the rank of every suffix by h
    bytes follows the rank by 2h bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        n = self.n = len(data)
        padded = np.zeros(n + 8, np.uint64)
        padded[:n] = data
        self.head = np.zeros(n, np.uint64)  # the first 8 bytes of each suffix
        for i in range(8):
            self.head |= padded[i : n + i] << np.uint64(56 - 8 * i)
        self.ranks = [(8, self._rank(self.head))]
        while self.ranks[-1][0] < depth:
            h, rank = self.ranks[-1]
            after = np.zeros(n, np.uint64)
            after[: max(0, n - h)] = rank[h:]
            self.ranks.append((2 * h, self._rank(rank.astype(np.uint64) << np.uint64(32) | after)))

    @staticmethod
    def _rank(keys: np.ndarray) -> np.ndarray:
        """1 for the least key; equal keys have equal ranks."""
        order = np.argsort(keys)
        sorted_ = keys[order]
        rank = np.empty(len(keys), np.uint32)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(sorted_[1:] != sorted_[:-1])])[: len(keys)]
        return rank

    def order(self, starts: np.ndarray) -> np.ndarray:
        """The given suffixes in suffix order, equal ones by position."""
        return starts[np.argsort(self.ranks[-1][1][starts], kind="stable")]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of suffixes has in common at its start,
        exact below twice the depth."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for h, rank in reversed(self.ranks):
            inside = (a < self.n) & (b < self.n)
            same = inside & (rank[np.minimum(a, self.n - 1)] == rank[np.minimum(b, self.n - 1)])
            for x in (a, b, total):
                x += h * same
        inside = (a < self.n) & (b < self.n)
        differ = self.head[np.minimum(a, self.n - 1)] ^ self.head[np.minimum(b, self.n - 1)]
        for i in range(1, 8):
            total += inside & (differ >> np.uint64(64 - 8 * i) == 0)
        return total


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the index of the nearest smaller one before it, or -1."""
    least = [values]
    while 1 << len(least) <= len(values):
        span, last = 1 << (len(least) - 1), least[-1]
        wider = last.copy()
        wider[span:] = np.minimum(last[span:], last[:-span])
        least.append(wider)
    at = np.arange(len(values)) - 1
    for k in range(len(least) - 1, -1, -1):
        step = (at >= 0) & (least[k][np.maximum(at, 0)] >= values)
        at = np.where(step, at - (1 << k), at)
    return np.maximum(at, -1)


def longest_previous_factors(suffixes: Suffixes, starts: np.ndarray, later: bool = False) -> np.ndarray:
    """For each of the given starts, the length of the longest match with
    another of them that lies before it (``later``: behind it).

    In suffix order, the best match among earlier positions is the nearest
    one on either side, so two comparisons for each suffix are enough."""
    order = suffixes.order(starts)
    value = -order if later else order
    best = np.zeros(len(order), np.int64)
    for near in (nearest_smaller(value), len(order) - 1 - nearest_smaller(value[::-1])[::-1]):
        found = (near >= 0) & (near < len(order))
        best[found] = np.maximum(best[found], suffixes.common(order[found], order[near[found]]))
    lengths = np.zeros(suffixes.n, np.int64)
    lengths[order] = best
    return lengths[starts]
