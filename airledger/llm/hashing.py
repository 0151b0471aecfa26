"""64-bit hash functions for NumPy arrays, deterministic across machines."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_INVERSE_BASE = pow(GOLDEN_RATIO, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. Distinct inputs never collide."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def karp_rabin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling hash of every window of ``window_size`` values using :func:`range_hashes`."""
    return range_hashes(
        values, slice(max(len(values) - window_size + 1, 0)), slice(window_size, None)
    )


def range_hashes(
    values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
) -> np.ndarray:
    """Compute the polynomial hash of each range of values. Prefix sums make the cost independent of range length."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(GOLDEN_RATIO, len(values)), out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(prefix_sums)
    )[starts]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of every 8-byte sliding window as a big-endian unsigned integer."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
