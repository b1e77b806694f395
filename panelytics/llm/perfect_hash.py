"""A minimal perfect hash for 128-bit keys, using about 3.3 bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array. Non-colliding keys set their bit, and colliding keys move on to
the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
"""

import numpy as np

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys, given as rows of two uint64 values, to slots 0 through n - 1."""

    def __init__(self, words: np.ndarray, level_sizes: np.ndarray):
        self.words = words
        self.level_sizes = level_sizes
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for `keys`, which must be non-empty and distinct."""
        levels = []
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            position = _hash_to_position(keys, len(levels), size)
            levels.append(np.bincount(position, minlength=size) == 1)
            keys = keys[~levels[-1][position]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(words, np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word, bit = np.divmod(
                offset + _hash_to_position(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask != 0
            rank = self._set_before[word] + np.bitwise_count(
                self.words[word] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Map keys to bit positions in a level, using double hashing and the SplitMix64 finalizer."""
    mixed = keys[:, 0] + keys[:, 1] * np.uint64(level) + np.uint64(level)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ mixed >> 31) % np.uint64(size)).astype(np.int64)
