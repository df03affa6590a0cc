"""Counts of hashed keys over a whole corpus: compact shuffles by key range, and a log-frequency Bloom filter."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text for each shard of the counts and for each part of texts that ask for them.
PART_CHARS = 8_000_000
# Keys that a task adds up before it passes them on.
COUNTED_AT_ONCE = 2_000_000
# Counts up to the first number have a level each; further levels lie apart by the second as a factor.
EXACT_LEVELS, LEVEL_RATIO = 4, 1.25
BITS_PER_ENTRY = 12
PROBES = 6


def packed(values: np.ndarray) -> bytes:
    """8-byte values with their first bytes together, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def in_shards(keys: np.ndarray, n_shards: int, bits: int) -> list[slice]:
    """Where each shard lies in sorted keys of so many bits."""
    starts = np.arange(1, n_shards, dtype=np.uint64) * np.uint64((2**bits - 1) // n_shards)
    edges = [0, *np.searchsorted(keys, starts).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


class LogFrequencyFilter:
    """Approximate counts of 64-bit keys; never below the level stored, rarely above.

    A count between two levels takes the upper one with the probability that
    keeps its mean, so sums over many keys stay close to the true sums.
    """

    def __init__(self, n_bits: int, bits: np.ndarray | None = None):
        self.n_bits = n_bits
        self.bits = np.zeros(n_bits // 8 + 1, np.uint8) if bits is None else bits

    @staticmethod
    def value(level: np.ndarray) -> np.ndarray:
        """The count that a level stands for."""
        return np.minimum(level, EXACT_LEVELS) * LEVEL_RATIO ** np.maximum(level - EXACT_LEVELS, 0)

    @staticmethod
    def levels(counts: np.ndarray) -> np.ndarray:
        above = np.floor(np.log(np.maximum(counts / EXACT_LEVELS, 1)) / math.log(LEVEL_RATIO)).astype(np.int64)
        lower = np.minimum(counts, EXACT_LEVELS).astype(np.int64) + above
        low, high = LogFrequencyFilter.value(lower), LogFrequencyFilter.value(lower + 1)
        # The draws depend on nothing but the number of keys, so a repeated task gives the same levels.
        draws = np.random.default_rng(len(counts)).random(len(counts))
        return lower + (draws < (counts - low) / (high - low))

    def _places(self, keys: np.ndarray, level: int):
        h = (keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
        step = (h >> np.uint64(17)) | np.uint64(1)
        for _ in range(PROBES):
            yield (h % np.uint64(self.n_bits)).astype(np.int64)
            h = h + step

    def add(self, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in self._places(keys[levels >= level], level):
                np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """What each key's level stands for; 0 for keys that were not added."""
        level_of = np.zeros(len(keys), np.int64)
        alive, level = np.arange(len(keys)), 1
        while len(alive):
            held = np.ones(len(alive), bool)
            for at in self._places(keys[alive], level):
                held &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            alive = alive[held]
            level_of[alive] = level
            level += 1
        return self.value(level_of)


def n_parts(texts: DataFrame) -> int:
    return 1 + (texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // PART_CHARS


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    joined = joined[order]
    starts = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else np.empty(0, np.int64)
    return joined[starts], np.add.reduceat(np.concatenate(counts)[order], starts) if len(starts) else np.empty(0, np.int64)
