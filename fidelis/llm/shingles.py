"""Word shingles as 64-bit hashes, and HyperMinHash registers that estimate how alike two sets are.

A HyperMinHash register keeps, of the smallest hash in its bucket, only the number of leading zeros
and the ten bits after them: 16 bits instead of 64. Sets share a register with a probability of their
Jaccard similarity, plus a small chance that different hashes look alike, which the estimate corrects.

Sets with fewer hashes than registers leave buckets empty. Those are filled from a second hash of the
same shingles and, if still empty, from a hash of their own over all shingles, so a set of any size
has all its registers and the probability above holds exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

REGISTERS = 256
MANTISSA_BITS = 10
#: Probability that registers of different hashes are equal: the sum over leading-zero counts z of
#: (2^-(z+1))^2 that both have z, times that of equal mantissas.
COLLISION = 2.0**-MANTISSA_BITS / 3
REMEMBERED_WORDS = 100_000

_BUCKET_BITS = REGISTERS.bit_length() - 1
_FULL = np.uint64(2**64 - 1)
#: Odd constants that tell apart the words of a shingle, and the hashes of the registers.
_ODD = np.array([xxhash.xxh3_64_intdigest(b"%d" % i) | 1 for i in range(64 + REGISTERS)], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_HASHES = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words, with A-Z in lower case.

    A text with fewer words is one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    take = min(width, len(words))
    count = len(words) - take + 1
    combined = np.full(count, np.uint64(take), np.uint64)
    for i in range(take):
        combined += hashes[i : i + count] * _ODD[i + 3]
    return np.unique(mix(combined))


def set_key(hashes: np.ndarray) -> bytes:
    """16 bytes that are equal for equal sets."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def registers(hashes: np.ndarray) -> np.ndarray:
    """The set's HyperMinHash registers (uint16); all zero for an empty set."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    smallest = np.full(REGISTERS, _FULL)
    for salt in (_ODD[1], _ODD[2]):
        salted = mix(hashes * salt)
        bucket = (salted >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp)
        found = np.full(REGISTERS, _FULL)
        np.minimum.at(found, bucket, salted << np.uint64(_BUCKET_BITS))
        smallest = np.where(smallest == _FULL, found, smallest)
        if (smallest != _FULL).all():
            break
    empty = np.flatnonzero(smallest == _FULL)
    for some in np.array_split(empty, len(hashes) * len(empty) // 1_000_000 + 1):
        smallest[some] = mix(hashes[:, None] * _ODD[64 + some]).min(axis=0, initial=_FULL)
    return _compressed(smallest)


def _compressed(values: np.ndarray) -> np.ndarray:
    """Leading zeros (up to 63) and the ten bits after the first one bit."""
    zeros = np.zeros(len(values), np.uint64)
    rest = values.copy()
    for step in (32, 16, 8, 4, 2, 1):
        empty = rest < np.uint64(1) << np.uint64(64 - step)
        zeros += np.where(empty, np.uint64(step), np.uint64(0))
        rest = np.where(empty, rest << np.uint64(step), rest)
    mantissa = (rest << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimated_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the sets behind rows of registers, corrected for chance collisions."""
    return np.maximum(0, ((left == right).mean(axis=-1) - COLLISION) / (1 - COLLISION))


def intersections(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many hashes a sorted, non-empty set shares with each of the other non-empty sets."""
    joined = np.concatenate(others)
    shared = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    return np.add.reduceat(shared.astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))
