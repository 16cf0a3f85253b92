"""Signature trees: find the pairs of sets in a group that may overlap enough.

Leaves are sets, each with its size and a bitmap in which every element sets one bit.  A
node above them holds the OR of their bitmaps and the range of their sizes.  Two trees
(or one with itself) are walked together from the roots: a pair of nodes is dropped with all
that lies below it once the largest overlap that any of its sets can have is too small.
All groups of a batch are walked at the same time, level by level.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
# Bytes of bitmaps compared at once.
COMPARED = 1 << 24


def bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` bits as 64-bit words; folding one in half gives the bitmap of half the bits."""
    at = hashes & np.uint64(bits - 1)
    out = np.zeros(bits // 64, np.uint64)
    np.bitwise_or.at(out, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return out


def fold(words: np.ndarray, bits: int) -> np.ndarray:
    """The bitmap cut down to ``bits`` bits."""
    return np.bitwise_or.reduce(words.reshape(-1, bits // 64), axis=0)


class Level:
    """Nodes of one height over all groups; ``first`` and ``count`` tell their children."""

    def __init__(self, tree, maps, low, high, spare, label_low, label_high, first=None, count=None):
        self.tree, self.maps, self.low, self.high, self.spare = tree, maps, low, high, spare
        self.label_low, self.label_high, self.first, self.count = label_low, label_high, first, count

    def parents(self) -> Level:
        """Up to FAN_OUT neighbours of the same tree under each new node."""
        new_tree = np.diff(self.tree, prepend=self.tree[0] - 1) != 0
        begin = np.flatnonzero(new_tree)
        rank = np.arange(len(self.tree)) - np.repeat(begin, np.diff(np.append(begin, len(self.tree))))
        first = np.flatnonzero(rank % FAN_OUT == 0)
        return Level(self.tree[first], np.bitwise_or.reduceat(self.maps, first, axis=0),
                     np.minimum.reduceat(self.low, first), np.maximum.reduceat(self.high, first),
                     np.maximum.reduceat(self.spare, first), np.minimum.reduceat(self.label_low, first),
                     np.maximum.reduceat(self.label_high, first), first,
                     np.diff(np.append(first, len(self.tree))))


def _possible(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether sets below nodes a and b can be similar, and the largest overlap they can have.

    Elements that share a bit hide from a bitmap; a set has (size - bits set) of them, and so at
    most as many of them lie in any overlap.
    """
    overlap = np.empty(len(a), np.int64)
    step = max(1, COMPARED // (8 * level.maps.shape[1]))
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        overlap[part] = np.bitwise_count(level.maps[a[part]] & level.maps[b[part]]).sum(axis=1, dtype=np.int64)
    overlap += np.minimum(level.spare[a], level.spare[b])
    overlap = np.minimum(overlap, np.minimum(level.high[a], level.high[b]))
    one_label = (np.minimum(level.label_low[a], level.label_low[b])
                 == np.maximum(level.label_high[a], level.label_high[b]))
    near = (100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])
    return near & ~one_label & ((100 + percent) * overlap >= percent * (level.low[a] + level.low[b])), overlap


def similar_pairs(tree: np.ndarray, maps: np.ndarray, sizes: np.ndarray, labels: np.ndarray,
                  pairs_of_trees: tuple[np.ndarray, np.ndarray], percent: int) -> tuple:
    """Pairs of rows (i, j, largest overlap) whose Jaccard similarity may reach ``percent`` %.

    ``tree`` numbers the trees from 0, in order.  Rows with equal ``labels`` are known to be connected
    and are not paired.  ``pairs_of_trees`` names the trees to walk together; a tree may be
    paired with itself.
    """
    spare = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [Level(tree, maps, sizes, sizes, spare, labels, labels)]
    while len(levels[-1].tree) > tree[-1] + 1:
        levels.append(levels[-1].parents())
    a, b = pairs_of_trees
    for height in range(len(levels) - 1, -1, -1):
        kept, overlap = _possible(levels[height], a, b, percent)
        if height == 0:
            kept &= a != b
            return a[kept], b[kept], overlap[kept]
        a, b, level = a[kept], b[kept], levels[height]
        each = level.count[a] * level.count[b]
        place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        width = np.repeat(level.count[b], each)
        same = np.repeat(a == b, each)
        a, b = np.repeat(level.first[a], each) + place // width, np.repeat(level.first[b], each) + place % width
        once = ~same | (a <= b)
        a, b = a[once], b[once]
