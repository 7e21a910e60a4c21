"""Minimal perfect hash tables over 64-bit keys, as NumPy arrays."""

from __future__ import annotations

import numpy as np

from barsmith.llm.words import mix

#: Slots for each key still unplaced on a level.
SPACE_PER_KEY = 2


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + seed) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and level bits of a table over distinct ``keys``.

    A key takes the first level where no other key wants its bit; the number
    of set bits before it is its slot, so n keys fill the slots 0 to n - 1.
    """
    sizes, levels, left = [], [], keys
    while len(left):
        size = SPACE_PER_KEY * len(left) + 1
        at = _place(left, len(sizes), size)
        wanted = np.bincount(at, minlength=size)
        sizes.append(size)
        levels.append(wanted == 1)
        left = left[wanted[at] > 1]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


class Slots:
    """Finds the slot of a key; keys outside the table get any slot or -1."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes = sizes
        self.bits = bits
        self.before = np.cumsum(bits, dtype=np.int32)

    def of(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.sizes):
            at = start + _place(keys[left], level, size)
            found = self.bits[at]
            out[left[found]] = self.before[at[found]] - 1
            left = left[~found]
            start += size
        return out
