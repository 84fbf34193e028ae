"""A compressed index of a long sequence of symbols that finds any pattern by backward search."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol occurs before any place, from one packed row of bits for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.rows, rest = [], symbols
        for bit in range(self.bits - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.rows.append((bit, packed, before, len(ones) - int(ones.sum())))
            rest = np.concatenate((rest[~ones], rest[ones]))
        # After the last row equal symbols are neighbours; this is where each begins.
        self.start = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
        first = np.flatnonzero(np.diff(rest, prepend=-1))
        self.start[rest[first]] = first

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        for bit, packed, before, zeros in self.rows:
            word = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places - self.start[symbols]


class FMIndex:
    """Index of ``text``, whole numbers from 0, for patterns of up to ``longest`` symbols."""

    def __init__(self, text: np.ndarray, longest: int):
        self.text = text
        rank, span = text.astype(np.int64), 1
        while span < longest:  # order by twice as many symbols each time
            after = np.concatenate((rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64)))[: len(rank)]
            _, rank = np.unique(rank * (len(rank) + int(rank.max(initial=0)) + 2) + after, return_inverse=True)
            span *= 2
        self.places = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(text[self.places - 1])
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For patterns of the text itself: whether each also starts at an earlier place.

        All patterns are searched side by side, from their last symbol to their
        first; one that has become unique is given up.
        """
        symbols = self.text[starts + length - 1]
        low, high, open_ = self.first[symbols], self.first[symbols + 1], np.arange(len(starts))
        for k in range(length - 2, -1, -1):
            more = high - low > 1
            low, high, open_ = low[more], high[more], open_[more]
            symbols = self.text[starts[open_] + k]
            low = self.first[symbols] + self.tree.rank(symbols, low)
            high = self.first[symbols] + self.tree.rank(symbols, high)
        out = np.zeros(len(starts), bool)
        if len(open_):
            begins, group = np.unique(low, return_inverse=True)
            ends = np.zeros(len(begins), np.int64)
            ends[group] = high
            earliest = np.minimum.reduceat(np.append(self.places, 0), np.stack((begins, ends), axis=1).ravel())[::2]
            out[open_] = earliest[group] < starts[open_]
        return out
