"""Rank queries over a sequence of small class numbers: a wavelet matrix in numpy."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit sequence that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), dtype=np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Holds classes below ``2 ** levels``, one bit plane per level, in about a third of a byte per item and level."""

    def __init__(self, classes: np.ndarray, levels: int) -> None:
        self.planes: list[tuple[int, Bits, int]] = []
        for level in reversed(range(levels)):
            bits = (classes >> level) & 1
            ones = bits.astype(bool)
            self.planes.append((level, Bits(bits), len(classes) - int(np.count_nonzero(ones))))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, item: int, place: np.ndarray) -> np.ndarray:
        """Items of one class before each place."""
        start, end = np.zeros_like(place), place
        for level, bits, zeros in self.planes:
            a, b = bits.rank(start), bits.rank(end)
            start, end = (zeros + a, zeros + b) if item >> level & 1 else (start - a, end - b)
        return end - start

    def find(self, items: tuple[int, ...], number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place after the ``number``-th item of the given classes from ``low`` on, or ``high`` if there are fewer.

        Ranks only grow, so the place is found by bisection, for all queries at once.
        """
        count = lambda place: sum(self.rank(item, place) for item in items)
        goal, a, b = count(low) + number, low, high
        while (a < b).any():
            middle = (a + b) // 2
            enough = count(middle) >= goal
            a, b = np.where(enough | (a >= b), a, middle + 1), np.where(enough, middle, b)
        return a
