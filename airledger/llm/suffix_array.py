"""Blockwise suffix sorting with a difference cover, applied to a block of text within a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a sample of the
suffixes is ranked up front. The rest are sorted one bucket at a time by their first ``PERIOD`` bytes.
Ties are broken with a single comparison of sample ranks, regardless of the common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from airledger.llm.hashing import sliding_uint64_view

# A perfect difference cover: each value from 1 to 20 is the difference, modulo 21, of exactly one pair of elements.
PERIOD = 21
DIFFERENCE_COVER = (0, 1, 6, 8, 18)

# A sort key packs a rank followed by five bytes of text into 63 bits.
_KEY_BYTES = 5
MAX_TEXT_BYTES = 1 << (63 - 8 * _KEY_BYTES)

_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)


def sorted_buckets(
    text: bytes, positions: np.ndarray, bucket_size: int = 1 << 14
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the given positions in consecutive buckets of about ``bucket_size``.

    The text must consist of UTF-8 fragments. Suffixes that share their first five bytes are in the same bucket.
    """
    if len(text) >= MAX_TEXT_BYTES or b"\xff" in text:
        raise ValueError(f"A block must hold UTF-8 and be under {MAX_TEXT_BYTES} bytes")
    # Increment every byte so that the zero padding sorts before any text.
    words = sliding_uint64_view(
        (np.frombuffer(text, np.uint8) + 1).tobytes() + bytes(PERIOD + 8)
    )
    sample_ranks = _rank_sample(words, len(text))
    for bucket in _partition_suffixes(words, positions, bucket_size):
        ranks, tied = _rank_by_period(words, bucket)
        ranks[tied] += _break_ties(bucket[tied], ranks[tied], sample_ranks)
        sorted_bucket = np.empty_like(bucket)
        sorted_bucket[ranks] = bucket
        yield sorted_bucket


def shares_prefix_with_previous(
    text: bytes, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes (at least 8) match the previous suffix."""
    words = sliding_uint64_view(text)
    candidates = np.arange(1, len(suffixes))
    for offset in (*range(0, length - 8, 8), length - 8):
        candidates = candidates[
            words[suffixes[candidates] + offset]
            == words[suffixes[candidates - 1] + offset]
        ]
    shares_prefix = np.zeros(len(suffixes), bool)
    shares_prefix[candidates] = True
    return shares_prefix


def _partition_suffixes(
    words: np.ndarray, positions: np.ndarray, bucket_size: int
) -> Iterator[np.ndarray]:
    """Range-partition the positions into buckets, using splitters sampled evenly from their suffixes."""
    prefixes = _prefix_keys(words, positions)
    step = max(bucket_size // 64, 1)
    splitters = np.unique(
        np.sort(prefixes[::step])[:: bucket_size // step][1:]
    ).tolist()
    for low, high in zip([0, *splitters], [*splitters, 1 << 8 * _KEY_BYTES]):
        if len(bucket := positions[(low <= prefixes) & (prefixes < high)]):
            yield bucket


def _rank_sample(words: np.ndarray, text_length: int) -> np.ndarray:
    """Rank the suffixes in the difference cover sample by prefix doubling. Returns ranks in text order."""
    sample = np.flatnonzero(
        np.tile(_IN_COVER, text_length // len(_IN_COVER) + 1)[: text_length + 1]
    )
    ranks, tied = _rank_by_period(words, sample)
    step = len(DIFFERENCE_COVER)
    while len(tied):
        tied = _refine_ranks(ranks, tied, ranks[tied + step])
        step *= 2
    return ranks


def _rank_by_period(
    words: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rank suffixes by at least their first ``PERIOD`` bytes. Returns the ranks and the indices still tied."""
    ranks = np.zeros(len(positions), np.int64)
    tied = np.arange(len(positions))
    for offset in range(0, PERIOD, _KEY_BYTES):
        tied = _refine_ranks(ranks, tied, _prefix_keys(words, positions[tied] + offset))
    return ranks, tied


def _break_ties(
    positions: np.ndarray, tie_groups: np.ndarray, sample_ranks: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of each suffix within its tie group.

    Two tied suffixes have the same order as the sample suffixes reached by a common shift below ``PERIOD``.
    The cover is perfect, so there is exactly one such shift for suffixes with different residues, and
    ``len(DIFFERENCE_COVER)`` for those with the same residue. Summing over all shifts overcounts only the latter.
    """

    def get_sample_ranks(shifted: np.ndarray) -> np.ndarray:
        return sample_ranks[
            shifted // PERIOD * len(DIFFERENCE_COVER)
            + np.searchsorted(DIFFERENCE_COVER, shifted % PERIOD)
        ]

    residues = positions % PERIOD
    residue_groups = tie_groups + _rank_within_groups(tie_groups, residues)[0]
    local_ranks = (1 - len(DIFFERENCE_COVER)) * _rank_within_groups(
        residue_groups, get_sample_ranks(positions + -residues % PERIOD)
    )[0]
    for shift in range(PERIOD):
        covered = np.flatnonzero(_IN_COVER[shift:][residues])
        local_ranks[covered] += _rank_within_groups(
            tie_groups[covered], get_sample_ranks(positions[covered] + shift)
        )[0]
    return local_ranks


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` in place using a secondary key. Returns the indices that remain tied."""
    local_ranks, still_tied = _rank_within_groups(ranks[tied], keys)
    ranks[tied] += local_ranks
    return tied[still_tied]


def _rank_within_groups(
    groups: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's count of smaller keys in its group, and the indices of entries tied within a group."""
    sort_keys = groups << 8 * _KEY_BYTES | keys
    order = np.argsort(sort_keys)
    is_new_key = _run_boundaries(sort_keys[order])
    is_new_group = _run_boundaries(groups[order])
    indices = np.arange(len(order))
    local_ranks = np.empty(len(order), np.int64)
    local_ranks[order] = np.maximum.accumulate(
        indices * is_new_key[:-1]
    ) - np.maximum.accumulate(indices * is_new_group[:-1])
    return local_ranks, order[~(is_new_key[:-1] & is_new_key[1:])]


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, with a trailing ``True`` sentinel."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def _prefix_keys(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (words[positions] >> 8 * (8 - _KEY_BYTES)).view(np.int64)
