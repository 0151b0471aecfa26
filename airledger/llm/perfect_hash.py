"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets. Each bucket has a *pilot*: a displacement value that maps its keys to slots
without collisions. Buckets are processed largest first. Single-key buckets are assigned a free slot directly,
encoded as a negative pilot, so n keys fill exactly n slots. Keys must be well-mixed unsigned 64-bit integers.
"""

import numpy as np

from airledger.llm.hashing import GOLDEN_RATIO, mix64

PILOT = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // _KEYS_PER_BUCKET + 1


def assign_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (mix64(keys) % bucket_count(key_count)).astype(np.int64)


def assign_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot given its pilot. A key outside the original key set maps to another key's slot."""
    displaced = mix64(keys + (pilots.astype(np.uint64) + 1) * GOLDEN_RATIO) % key_count
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto slots 0 to ``len(keys) - 1``."""
    key_count = len(keys)
    if len(np.unique(keys)) < key_count:
        raise ValueError("The keys must be distinct")
    buckets = assign_buckets(keys, key_count)
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(key_count), PILOT)
    is_free = np.ones(key_count, bool)
    for size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        key_indices = np.flatnonzero(bucket_sizes == size)
        # One row per bucket. Each iteration tries the same pilot on all pending buckets at once.
        pending = key_indices[np.argsort(buckets[key_indices])].reshape(-1, size)
        while len(pending):
            slots = assign_slots(keys[pending], pilots[buckets[pending]], key_count)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_occurrence.reshape(slots.shape) & is_free[slots]).all(
                axis=1
            )
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
            pilots[buckets[pending[:, 0]]] += 1
    pilots[np.sort(buckets[bucket_sizes == 1])] = ~np.flatnonzero(is_free)
    return pilots
