"""Minimal perfect hashing in numpy: n distinct keys map to the slots 0 to n-1.

Each level hashes the keys still left into a bit array about twice their
number; keys alone at their bit stay there, the others go on to the next level.
A key's slot is the number of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WORD = np.uint64(63)
_ONE = np.uint64(1)


class PerfectHash(NamedTuple):
    """Bit arrays of all levels in one, as 64-bit words, and the set bits before each word."""

    level_bits: np.ndarray
    words: np.ndarray
    ranks: np.ndarray


def mix(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of two unsigned 64-bit halves of a key."""
    x = a ^ (b * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64((seed + 1) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _ranks(words: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(words).astype(np.int64)
    return np.cumsum(counts) - counts


def build(a: np.ndarray, b: np.ndarray) -> PerfectHash:
    """The hash of distinct keys, given as two arrays of unsigned 64-bit halves."""
    sizes, levels = [], []
    while a.size:
        size = max(64, -(-2 * a.size // 64) * 64)
        at = (mix(a, b, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = ~alone[at]
        a, b = a[left], b[left]
    words = np.concatenate(levels) if levels else np.zeros(0, "<u8")
    return PerfectHash(np.array(sizes, np.int64), words, _ranks(words))


def restore(level_bits: np.ndarray, words: np.ndarray) -> PerfectHash:
    """The hash from the two arrays that need storing."""
    return PerfectHash(level_bits, words, _ranks(words))


def slots(table: PerfectHash, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was not built in gets any slot, or -1."""
    found = np.full(a.size, -1, np.int64)
    left = np.arange(a.size)
    before = 0
    for level, size in enumerate(table.level_bits.tolist()):
        at = (mix(a[left], b[left], level) % np.uint64(size)).astype(np.int64) + before
        word, bit = table.words[at >> 6], at.astype(np.uint64) & _WORD
        hit = (word >> bit) & _ONE == _ONE
        inside = np.bitwise_count(word[hit] & ((_ONE << bit[hit]) - _ONE))
        found[left[hit]] = table.ranks[at[hit] >> 6] + inside
        left = left[~hit]
        before += size
        if not left.size:
            break
    return found
