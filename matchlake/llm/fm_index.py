"""FM-index over a sequence of symbols: finds where phrases occur without scanning the sequence."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        later = np.zeros(n, np.int64)
        later[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        changed = np.empty(n, np.int64)
        changed[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        rank, width = changed, 2 * width
        if n == 0 or rank.max() == n - 1:
            return order


class WaveletTree:
    """Counts a symbol in any prefix of a sequence: one bit of the symbol per level, one lookup per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = max(1, int(n_symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for i, level in enumerate(reversed(range(self.bits))):
            one = ((symbol >> level) & 1).astype(bool)
            ones_start, ones_end = self.ones[i][start], self.ones[i][end]
            start = np.where(one, self.zeros[i] + ones_start, start - ones_start)
            end = np.where(one, self.zeros[i] + ones_end, end - ones_end)
        return end - start


class FMIndex:
    """Index of a sequence of symbols 1 to ``n_symbols - 1``; 0 separates pieces and is in no phrase."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 8):
        # The closing 0 makes the last piece end like all others.
        symbols = np.append(symbols.astype(np.int64), 0)
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.tree = WaveletTree(self.last, n_symbols)
        # Positions behind a 0 are stored too, so no walk has to step over one.
        self.sampled = np.where((order % sample_every == 0) | (self.last == 0), order, -1)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of all phrases, as (phrase number, position).

        ``phrases`` has one phrase in each row, aligned right. Backward search
        narrows a range of sorted suffixes by one symbol a step.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            step = live[lengths[live] >= back]
            symbol = phrases[step, -back]
            low[step] = self.first_row[symbol] + self.tree.rank(symbol, low[step])
            high[step] = self.first_row[symbol] + self.tree.rank(symbol, high[step])
            live = live[high[live] > low[live]]
        counts = (high - low)[live]
        phrase = np.repeat(live, counts)
        row = np.repeat(low[live] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return phrase, self._positions(row)

    def _positions(self, row: np.ndarray) -> np.ndarray:
        """Walk each suffix back to one with a stored position."""
        position, steps, walking = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(walking):
            known = self.sampled[row]
            found = known >= 0
            position[walking[found]] = known[found] + steps
            walking, row = walking[~found], row[~found]
            symbol = self.last[row]
            row, steps = self.first_row[symbol] + self.tree.rank(symbol, row), steps + 1
        return position
