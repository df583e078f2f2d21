"""Sorting suffixes by comparing hashes of their prefixes, and what sorted suffixes tell about repeats."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from matchlake.llm.text_arrays import PrefixHash, byte_codes


class Suffixes:
    """Suffixes ``data[start:end]``, compared in time logarithmic in their length.

    Hashes of all prefixes tell whether two stretches are equal; binary search
    finds the longest equal one, and the next byte decides.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray):
        self.data, self.start, self.end, self.group = data, start, end, group
        self.hash = PrefixHash(byte_codes(fold_case=False)[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a`` and ``b``."""
        x, y = self.start[a], self.start[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.end[a] - x, self.end[b] - y)
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.hash.of(x, x + middle) == self.hash.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``: by group, then bytes; a prefix comes first."""
        shared = self.common(a, b)
        x, y = self.start[a] + shared, self.start[b] + shared
        ended_a, ended_b = x >= self.end[a], y >= self.end[b]
        last = len(self.data) - 1
        smaller = np.where(ended_a | ended_b, ended_a & ~ended_b, self.data[np.minimum(x, last)] < self.data[np.minimum(y, last)])
        return np.where(self.group[a] == self.group[b], smaller, self.group[a] < self.group[b])

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted order, and each suffix's common prefix with the one before it (-1 in another group).

        Common prefixes are checked byte by byte, so equal hashes of different
        stretches cannot pass for a repeat.
        """
        order = merge_sort(len(self.start), self.before)
        shared = np.full(len(order), -1, np.int64)
        inside = np.flatnonzero(self.group[order][1:] == self.group[order][:-1]) + 1
        shared[inside] = self._checked(order[inside - 1], order[inside])
        return order, shared

    def _checked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        steps = np.arange(int(shared.sum())) - np.repeat(np.cumsum(shared) - shared, shared)
        differs = self.data[np.repeat(self.start[a], shared) + steps] != self.data[np.repeat(self.start[b], shared) + steps]
        wrong = np.flatnonzero(differs)
        pair = np.repeat(np.arange(len(a)), shared)[wrong]
        np.minimum.at(shared, pair, steps[wrong])
        return shared


def merge_sort(n: int, before: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sort 0 to n - 1 by a comparison of whole arrays, merging all pairs of runs of one width at once."""
    order, width = np.arange(n), 1
    while width < n:
        place = np.arange(n)
        run = place // width
        other = (run ^ 1) * width
        low, high = np.minimum(other, n), np.minimum(other + width, n)
        # An item's place is its place in its own run and how many of the other run come before it.
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            mine, theirs, left = order[open_], order[middle], run[open_] % 2 == 0
            earlier = before(np.where(left, theirs, mine), np.where(left, mine, theirs))
            earlier = np.where(left, earlier, ~earlier)  # of equal items, those of the left run come first
            low[open_[earlier]] = middle[earlier] + 1
            high[open_[~earlier]] = middle[~earlier]
        target = (run // 2) * 2 * width + place % width + low - np.minimum(other, n)
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def repeated_windows(pieces: list[bytes], anchor: np.ndarray, group: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Which stretches of ``length`` bytes occur in more than one piece of a group.

    All pieces of a group hold the same anchor, at ``anchor``, and equal
    stretches have it at the same place. Piece i has ``windows[i]`` stretches,
    one from each of its first bytes on. Returns a matrix: row i and column k
    tell of the stretch that starts k bytes ahead of the anchor.

    Pieces are sorted by what follows the anchor, and by what precedes it, read
    backwards. A stretch repeats if another piece agrees on enough of both.
    """
    sizes = np.array([len(p) for p in pieces])
    start = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces), np.uint8)
    after = Suffixes(data, start + anchor, start + sizes, group).sort()
    ahead = Suffixes(data[::-1], len(data) - start - anchor, len(data) - start, group).sort()
    most = int(anchor.max()) + 1
    found = np.zeros((len(pieces), most), bool)
    for k in range(most):
        has = np.flatnonzero((k <= anchor) & (k > anchor - windows))
        classes = []
        for (order, shared), needed in ((after, length - k), (ahead, k)):
            number = np.empty(len(order), np.int64)
            number[order] = np.cumsum(shared < needed)
            classes.append(number[has])
        both = classes[0] * (len(pieces) + 1) + classes[1]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        found[has[order[1:][same]], k] = found[has[order[:-1][same]], k] = True
    return found
