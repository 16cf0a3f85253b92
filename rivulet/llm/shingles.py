"""Hashing words and word shingles of many texts at once with numpy."""

from __future__ import annotations

import hashlib

import numpy as np

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = 0x9E3779B97F4A7C15
# Bytes hashed at once; longer inputs are cut at white space.
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit numbers."""
    start = np.uint64(seed * STEP % 2**64)
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(STEP)
    return mix(start + steps) | np.uint64(1)


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = constants(256, 1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_POWER = int(constants(1, 2)[0])


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _POWER, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in UTF-8 bytes; words that differ only in A-Z case are equal."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        block = data[at:end]
        inside = ~_IS_SPACE[block]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, stop = edges[::2], edges[1::2]
        if len(begin):
            places = np.flatnonzero(inside)
            sizes = stop - begin
            first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            terms = _BYTE[block[places]] * _powers(int(sizes.max()))[places - np.repeat(begin, sizes)]
            starts.append(begin + at)
            hashes.append(mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64)))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``width`` words in a row; a text with fewer words has all of them as its only
    shingle, and one without words has none.
    """
    # a line feed between texts ends the last word of each
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts, words = word_hashes(data)
    last = np.searchsorted(starts, ends)
    factors = constants(width, 3)
    out, begin = [], 0
    for end in last:
        own = words[begin:end]
        begin = end
        span = min(width, len(own))
        if span:
            count = len(own) - span + 1
            total = np.full(count, span, np.uint64)
            for k in range(span):
                total += own[k:k + count] * factors[k]
            own = np.unique(mix(total))
        out.append(own)
    return out


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit name for a set of hashes."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
