"""A minimal perfect hash: n different keys get the slots 0 to n - 1 without collision.

Each level is a bit array about twice as long as the keys left. Keys alone on their
position set its bit; the others go on to the next level. A key's slot is the number of
set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfscan.llm.batches import mix


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    shift = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(keys + shift) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, independent of its slot, to tell strange keys apart."""
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    sizes: np.ndarray  # bits of each level
    bits: np.ndarray  # 0 or 1 for every position of all levels

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: unsigned 64-bit integers, none twice."""
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 8
            at = _positions(keys, len(sizes), size)
            hits = np.bincount(at, minlength=size)
            sizes.append(size)
            levels.append((hits == 1).astype(np.uint8))
            keys = keys[hits[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, np.uint8)]))

    @cached_property
    def _ranks(self) -> np.ndarray:
        """Set bits up to each position, added up once for all look-ups."""
        return np.cumsum(self.bits, dtype=np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        before = self._ranks
        found = np.full(len(keys), -1, np.int64)
        start = 0
        for level, size in enumerate(self.sizes):
            open_keys = np.flatnonzero(found < 0)
            at = start + _positions(keys[open_keys], level, int(size))
            hit = self.bits[at] == 1
            found[open_keys[hit]] = before[at[hit]] - 1
            start += int(size)
        return found
