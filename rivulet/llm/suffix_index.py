"""A suffix array with a wavelet tree: where does a substring occur next?

Both work on a whole array of questions at once.  The suffix array is built by doubling: round ``k`` names all substrings
of ``2**k`` symbols, so the rounds also tell how far two places agree.
"""

from __future__ import annotations

import numpy as np


class SuffixIndex:
    """Index of ``symbols``, numbers from 0 that end with one that occurs nowhere else.

    ``names[k][i]`` is the first place in the suffix array of those that begin with the ``2**k`` symbols at ``i``.
    Naming stops after substrings of at least ``longest`` symbols, or when all are distinct.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.names = [self._first_of_equals(symbols[self.order], np.arange(size), np.empty(size, np.int64))]
        width = 1
        while width < longest:
            names = self.names[-1]
            sorted_names = names[self.order]
            alone = np.append(sorted_names[1:] != sorted_names[:-1], True) & (sorted_names == np.arange(size))
            at = np.flatnonzero(~alone)
            if not len(at):
                break
            # only places that share their name are sorted again, by what follows
            place = self.order[at]
            follows = place + width
            key = names[place] * (size + 1) + np.where(follows < size, names[np.minimum(follows, size - 1)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            self.order[at] = place[by_key]
            self.names.append(self._first_of_equals(key[by_key], at, names.copy()))
            width *= 2
        self.tree = WaveletTree(self.order)

    def _first_of_equals(self, keys: np.ndarray, at: np.ndarray, names: np.ndarray) -> np.ndarray:
        first = np.append(True, keys[1:] != keys[:-1])
        names[self.order[at]] = at[np.flatnonzero(first)][np.cumsum(first) - 1]
        return names

    def range_of(self, level: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of the suffix array whose suffixes begin with the ``2**level`` symbols at each place."""
        names = self.names[level]
        return names[places], np.searchsorted(names[self.order], names[places], side="right")

    def agree_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from a and from b on are the same."""
        a, b, begin = a.copy(), b.copy(), a
        top = len(self.names) - 1
        for level in [*range(top, -1, -1)]:
            names = self.names[level]
            going = np.flatnonzero(names[a] == names[b])
            while len(going):
                a[going] += 1 << level
                b[going] += 1 << level
                going = going[names[a[going]] == names[b[going]]] if level == top else going[:0]
        return a - begin

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before a and before b are the same; a is never behind b."""
        a, b, begin = a.copy(), b.copy(), a
        top = len(self.names) - 1
        for level in range(top, -1, -1):
            names, step = self.names[level], 1 << level
            going = np.arange(len(a))
            while len(going):
                going = going[a[going] >= step]
                going = going[names[a[going] - step] == names[b[going] - step]]
                a[going] -= step
                b[going] -= step
                going = going if level == top else going[:0]
        return begin - a


class WaveletTree:
    """Ranks and range successors in a fixed array of numbers from 0 to its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []  # bit, and for each place how many values before it have a 0 there
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            zeros_before = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before))
            values = np.concatenate((values[~ones], values[ones]))

    def count_below(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values in each range are smaller than its limit."""
        below = np.zeros(len(begin), np.int64)
        for bit, zeros in self.levels:
            zero_begin, zero_end = zeros[begin], zeros[end]
            one = (limit >> bit) & 1 == 1
            below += np.where(one, zero_end - zero_begin, 0)
            begin = np.where(one, zeros[-1] + begin - zero_begin, zero_begin)
            end = np.where(one, zeros[-1] + end - zero_end, zero_end)
        return below

    def smallest(self, begin: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each range that has ``rank`` smaller ones; there must be one."""
        value = np.zeros(len(begin), np.int64)
        for bit, zeros in self.levels:
            zero_begin, zero_end = zeros[begin], zeros[end]
            one = rank >= zero_end - zero_begin
            value += one.astype(np.int64) << bit
            rank = np.where(one, rank - (zero_end - zero_begin), rank)
            begin = np.where(one, zeros[-1] + begin - zero_begin, zero_begin)
            end = np.where(one, zeros[-1] + end - zero_end, zero_end)
        return value
