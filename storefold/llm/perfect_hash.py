"""Minimal perfect hashing: number n known keys from 0 to n - 1 in about three bits a key.

Keys are dealt to buckets by hash, and each bucket gets its own function, so that many tasks can build them.
In a bucket every key hashes to a bit; a bit that one key alone hits is that key's place. The keys that collide
go on to a further, smaller level of bits. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of 63 bits for each level; level 0 deals keys to buckets."""
    h = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(31))) >> np.uint64(1)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """For distinct keys: the bits of each level, all bits as 64-bit words, and the keys in the order of their numbers."""
    sizes, bits, ordered = [], [], []
    while len(keys):
        size = 64 * -(-2 * len(keys) // 64)
        at = mix(keys, len(sizes) + 1) % size
        single = np.bincount(at, minlength=size) == 1
        placed = single[at]
        ordered.append(keys[placed][np.argsort(at[placed])])
        bits.append(np.packbits(single, bitorder="little").view("<u8"))
        sizes.append(size)
        keys = keys[~placed]
    return sizes, np.concatenate(bits), np.concatenate(ordered)


class Numbering(NamedTuple):
    """The functions of some of ``n_buckets`` buckets, one after another."""

    n_buckets: int
    row: np.ndarray  # where a bucket's function stands, or -1
    start: np.ndarray  # first bit by row and level
    size: np.ndarray  # bits by row and level; 0 behind the last
    words: np.ndarray
    before: np.ndarray  # set bits before each word
    keys: np.ndarray

    @classmethod
    def join(cls, n_buckets: int, buckets: list[int], sizes: list[list[int]], bits: list[bytes], keys: list[bytes]) -> Numbering:
        row = np.full(n_buckets, -1)
        row[buckets] = np.arange(len(buckets))
        size = np.zeros((len(buckets), max(map(len, sizes), default=0)), np.int64)
        for i, s in enumerate(sizes):
            size[i, : len(s)] = s
        start = (np.cumsum(size) - size.ravel()).reshape(size.shape)
        words = np.frombuffer(b"".join(bits), "<u8")
        set_bits = np.bitwise_count(words).astype(np.int64)
        return cls(n_buckets, row, start, size, words, np.cumsum(set_bits) - set_bits, np.frombuffer(b"".join(keys), "<i8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for one that no function was built for."""
        found = np.full(len(keys), -1)
        row = self.row[mix(keys, 0) % self.n_buckets]
        left = np.flatnonzero(row >= 0)
        for level in range(self.size.shape[1]):
            left = left[self.size[row[left], level] > 0]
            at = self.start[row[left], level] + mix(keys[left], level + 1) % self.size[row[left], level]
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(lower)
            left = left[~hit]
        some = np.flatnonzero(found >= 0)
        found[some[self.keys[found[some]] != keys[some]]] = -1
        return found
