"""Minimal perfect hashing: distinct 64-bit keys to the numbers from 0 to their count, in about four bits a key.

A level has twice as many places as keys are left. Each key whose place no other key wants stays there and
sets its bit; the others go on to the next level with another hash. A key's number is the count of bits set
before its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fidelis.llm.shingles import mix

WORD_BITS = 64


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = mix(np.array([level + 1], np.uint64))
    return (mix(keys ^ salt) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``sizes`` has the places of each level, ``bits`` the levels' bits one after the other, in 64-bit words."""

    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct uint64 keys."""
        sizes, bits = [], [np.empty(0, np.uint64)]
        while len(keys):
            size = -(-2 * len(keys) // WORD_BITS) * WORD_BITS
            at = _places(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(bits))

    @cached_property
    def _before(self) -> np.ndarray:
        """How many bits are set before each word."""
        return np.cumsum(np.r_[0, np.bitwise_count(self.bits).astype(np.int64)])

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that the hash wasn't built from gets any number, or -1."""
        found, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _places(keys[open_], level, size) + start
            word, bit = self.bits[at // WORD_BITS], (at % WORD_BITS).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1)))
            found[open_[here]] = self._before[at[here] // WORD_BITS] + below
            open_, start = open_[~here], start + size
        return found
