"""An FM-index over runs of numbered words, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

_SAMPLE = 8


class WaveletTree:
    """Counts of a symbol before a position, one array of bits for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            ones = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Runs are joined with a 0 after each; symbols are 1 to ``n_symbols - 1``."""

    def __init__(self, runs: list[np.ndarray], n_symbols: int):
        lengths = np.fromiter((len(r) + 1 for r in runs), np.int64, len(runs))
        self.run_starts = np.cumsum(lengths) - lengths
        self.size = size = int(lengths.sum())
        text = np.zeros(size, np.int64)
        for start, run in zip(self.run_starts, runs):
            text[start:start + len(run)] = run
        order = _suffix_order(text)
        before = text[order - 1]  # the last character of the text, a 0, precedes the first
        self.tree = WaveletTree(before, n_symbols)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))))
        self.before = before
        # Positions are kept at every run's start, where a walk back must end, and between.
        sampled = order % _SAMPLE == 0
        sampled |= before == 0
        self.sampled, self.order = sampled, order[sampled]
        self.sample_at = np.cumsum(sampled) - 1

    def _back(self, rows: np.ndarray) -> np.ndarray:
        symbol = self.before[rows]
        return self.first[symbol] + self.tree.rank(symbol, rows)

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which phrase (row of ``phrases``) occurs at which position, for all occurrences."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        count = high - low
        which = np.repeat(alive, count)
        rows = np.repeat(low, count) + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            rows[walking] = self._back(rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return which, self.order[self.sample_at[rows]] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; each 0 differs from the others, by position."""
    ends = np.flatnonzero(text == 0)
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    step, size = 1, len(text)
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(size, np.int64)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == size - 1 or step >= size:
            return order
