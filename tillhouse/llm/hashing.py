"""64-bit hash functions for integers, strings and substrings that are deterministic across processes."""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST_MIX)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND_MIX)
    return mixed ^ (mixed >> 31)


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer columns into one hash per row."""
    combined = mix_bits(first)
    for column in others:
        combined = mix_bits(combined ^ column.astype(np.uint64))
    return combined


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


class RollingHash:
    """Polynomial rolling hash that hashes any substring of a sequence in constant time.

    Adversarial inputs can collide, so these hashes are only used for candidate generation.
    """

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _powers(1 << len(symbols).bit_length())
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each substring `[start, end)`."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of the given width, in order."""
        return (self._sums[width:] - self._sums[:-width]) * self._inverses[
            : len(self._sums) - width
        ]


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = (
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_GOLDEN, pow(_GOLDEN, -1, 2**64))
    )
    return powers * np.uint64(_FIRST_MIX), inverses
