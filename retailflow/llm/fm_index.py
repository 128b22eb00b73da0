"""A compressed full-text index of word sequences, searched for many sequences at once.

The index keeps the Burrows-Wheeler transform of its sequences in a wavelet matrix:
one bit vector for each bit of a word's number, with counts per 64 bits.  Backward
search extends a match by the word before it with two rank queries.  Once a match has
``window`` words, its last word is dropped first, by widening the match's interval of
suffixes to all that agree in one word less.  So each word of a sequence costs one step,
however long the window.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits; ``rank`` counts the ones before each position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)


class WaveletMatrix:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, count: int):
        self.shifts = range(max(1, int(count - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((BitVector(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._down(np.arange(count), np.zeros(count, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, (bits, zeros) in zip(self.shifts, self.levels):
            ones = bits.rank(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._down(symbol, at) - self.first[symbol]


def _suffix_order(symbols: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and where the order changes within ``window - 1`` and ``window`` symbols.

    Every end of a sequence counts as a symbol of its own, so no two suffixes are equal.
    """
    size = len(symbols)
    rank = symbols + len(ends)
    rank[ends] = np.arange(len(ends))
    known, pairs = 1, None  # symbols that the ranks compare
    while True:
        if pairs is None and 2 * known > window - 1:
            half = np.r_[rank, np.full(window, -1)]
            pairs = [(half, k - known) for k in (window - 1, window)]
        later = np.zeros(size, np.int64)
        later[:-known] = rank[known:] + 1
        both = rank * (size + len(ends) + int(symbols.max()) + 2) + later
        order = np.argsort(both, kind="stable")
        new = np.r_[True, both[order][1:] != both[order][:-1]]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new) - 1
        known *= 2
        if new.all() and pairs is not None:
            break
    changes = []
    for half, gap in pairs:
        a, b = half[order], half[order + gap]
        changes.append(np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return order, changes


class FmIndex:
    """Index of sequences, laid end to end in ``words`` with ``lengths``; each has a ``label``."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, labels: np.ndarray, window: int):
        self.window = window
        self.known, numbers = np.unique(words, return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(words) + len(lengths), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = numbers + 1
        order, (shorter, whole) = _suffix_order(text, ends, window)
        self.size = len(text)
        self.transform = WaveletMatrix(text[order - 1], len(self.known) + 1)
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=len(self.known) + 1))]
        # Intervals of suffixes that agree in one word less than the window.
        self.shorter = np.r_[shorter, self.size]
        # The least label among the suffixes that agree in a whole window.
        self.whole = whole
        self.least = np.minimum.reduceat(np.repeat(labels, lengths + 1)[order], whole)

    def _extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.starts[symbol]
        return first + self.transform.rank(symbol, low), first + self.transform.rank(symbol, high)

    def least_labels(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """By window of the given sequences, in order, the least label of a sequence that has it.

        All windows have to occur in the index, as those of its own sequences do.
        """
        symbols = np.searchsorted(self.known, words) + 1
        ends = np.cumsum(lengths)
        windows = np.maximum(lengths - self.window + 1, 0)
        offsets = np.cumsum(windows) - windows
        found = np.zeros(int(windows.sum()), np.int64)
        active = np.flatnonzero(windows)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size)
        for step in range(int(lengths.max(initial=0))):
            going = lengths[active] > step
            active, low, high = active[going], low[going], high[going]
            if step >= self.window:
                run = np.searchsorted(self.shorter, low, "right")
                low, high = self.shorter[run - 1], self.shorter[run]
            low, high = self._extend(symbols[ends[active] - 1 - step], low, high)
            if step >= self.window - 1:
                place = np.searchsorted(self.whole, low, "right") - 1
                found[offsets[active] + lengths[active] - 1 - step] = self.least[place]
        return found
