"""A minimal perfect hash over 64-bit keys, in plain numpy arrays.

Keys are thrown at a bit array a little larger than their number; those that land alone keep their bit, the rest
go on to a smaller array with another seed, until none is left. A key's slot is the number of set bits before its
own, so n keys get the slots 0 to n-1 without gaps, at about three bits a key. Any 64-bit value gets some slot
or -1; callers keep the keys (or a fingerprint of each) by slot to tell members from strangers.
"""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ROOM = 2.0          # bits per key in each array
_MAX_LEVELS = 64     # each array keeps over half of its keys: 2**64 keys would be needed to get here


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit keys scrambled under a seed (wraps around on purpose)."""
    x = keys.astype(np.uint64) + np.uint64(int(_SPREAD) * (seed + 1) % 2**64)
    x ^= x >> np.uint64(31)
    x *= _MIX
    x ^= x >> np.uint64(29)
    x *= _SPREAD
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Slots of a fixed set of distinct 64-bit keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes = np.asarray(sizes, dtype=np.int64)
        self.bits = np.asarray(bits, dtype=np.uint8)
        self._set = np.unpackbits(self.bits)[: int(self.sizes.sum())].astype(bool)
        self._rank = np.cumsum(self._set, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Raises ValueError when keys repeat."""
        left = np.asarray(keys, dtype=np.uint64)
        sizes, levels = [], []
        while len(left):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(8, int(_ROOM * len(left)))
            at = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        flat = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
        return cls(np.array(sizes, dtype=np.int64), np.packbits(flat))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for values that are not among the keys."""
        keys = np.asarray(keys, dtype=np.uint64)
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        base = 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = base + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self._set[at]
            out[left[hit]] = self._rank[at[hit]]
            left = left[~hit]
            base += int(size)
        return out
