"""A minimal perfect hash: numbers n known keys from 0 to n - 1 in about three bits a key, without storing them."""

from __future__ import annotations

import numpy as np

MAX_LEVELS = 64


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.array((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1, np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Each level marks the places that only one of its keys hashes to; the others go on to the next level.

    A key's number is the count of marks before its own.
    """

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct integers."""
        self.sizes, levels = [], []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("keys are not distinct")
            size = 2 * len(keys) // 64 * 64 + 64
            place = _mixed(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            self.sizes.append(size)
            levels.append(np.packbits(alone))
            keys = keys[~alone[place]]
        self.bits = np.concatenate([*levels, np.zeros(0, np.uint8)])
        marks = np.bitwise_count(self.bits).astype(np.int64)
        self.before = np.cumsum(marks) - marks

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of known keys; an unknown key gets any number or -1, so callers compare it with the key kept there."""
        numbers = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = start + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            byte, bit = self.bits[place >> 3], place & 7
            found = (byte >> (7 - bit).astype(np.uint8)) & 1 == 1
            earlier = np.bitwise_count(byte & ~(255 >> bit).astype(np.uint8))
            numbers[left[found]] = (self.before[place >> 3] + earlier)[found]
            left, start = left[~found], start + size
        return numbers
