"""A full-text index over integer symbols: a Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before any position, from one bit vector per bit of the symbols.

    A bit vector takes one bit per symbol and one 32-bit count per 64 symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        symbols = symbols.astype(np.uint32)
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> np.uint32(bit)) & np.uint32(1) != 0
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, np.uint8)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            before = np.concatenate([[0], counts[:-1]]).astype(np.uint32)
            zeros = len(ones) - int(counts[-1])
            self.levels.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        begin, end = np.zeros(len(positions), np.int64), positions.astype(np.int64)
        for bit, packed, before, zeros in self.levels:
            ones = (symbols >> bit) & 1 != 0
            begin_ones, end_ones = (_ones_before(packed, before, at) for at in (begin, end))
            begin = np.where(ones, zeros + begin_ones, begin - begin_ones)
            end = np.where(ones, zeros + end_ones, end - end_ones)
        return end - begin


def _ones_before(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    word = at >> 6
    below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
    return before[word].astype(np.int64) + np.bitwise_count(packed[word] & below)


class FmIndex:
    """An index of many short texts that finds the smallest owner of a pair of symbols.

    ``symbols[i]`` is followed by ``symbols[follows[i]]`` (-1: the text ends
    there) and belongs to ``owners[i]``.  Suffixes are sorted by two symbols,
    all that a search here needs, and then by owner, so the first suffix of a
    found range has the smallest.
    """

    def __init__(self, symbols: np.ndarray, follows: np.ndarray, owners: np.ndarray, alphabet: int):
        ends = follows < 0
        after = np.where(ends, 0, symbols[follows] + 1)
        order = np.lexsort((owners, after, symbols))
        previous = np.zeros(len(symbols), np.int64)
        previous[follows[~ends]] = symbols[~ends] + 1
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.last = np.bincount(symbols[ends], minlength=alphabet)
        self.transform = WaveletMatrix(previous[order], alphabet + 1)
        self.owners = owners[order]

    def smallest_owner(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of symbols, which must occur in the index, the smallest owner of an occurrence."""
        # Backward search: all suffixes that start with the second symbol, then
        # those of them that the first one precedes.
        # A text's last symbol has none after it and sorts before those.
        before = self.transform.rank(first + 1, self.begins[second])
        return self.owners[self.begins[first] + self.last[first] + before]
