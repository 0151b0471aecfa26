"""Byte-level substring deduplication using suffix arrays.

Identical substrings are adjacent in a suffix array, but building one array over a large corpus would shuffle
one row per byte. Suffixes can only match on a full window if they select the same anchor (see ``anchors``),
so they are partitioned by anchor instead, as *fragments*: the bytes of a range of windows. Each task
concatenates its fragments into small blocks and sorts their suffixes with a difference cover (see
``suffix_array``). Hashes are only used for partitioning; equality is checked on the actual bytes.

The pipeline finds the *first* occurrence of every substring. All other windows are repeats, so duplicates
can be dropped by aggregation and nothing has to be joined back to them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.anchors import (
    extract_anchors,
    merge_adjacent_ranges,
    covered_ranges,
    find_equal_runs,
    find_gaps,
    unique_anchor_ranges,
    with_position_arrays,
)
from airledger.llm.corpus import select_texts
from airledger.llm.hashing import GOLDEN_RATIO
from airledger.llm.suffix_array import shares_prefix_with_previous, sorted_buckets
from airledger.llm.tasks import map_partitions, map_rows
from airledger.operators.frames import union_by_name
from airledger.operators.joins import size_aware_join
from airledger.sources.scratch import checkpoint_and_release_shuffles

# Blocks of this size can be sorted within the CPU cache.
_BLOCK_BYTES = 1 << 17
_WINDOWS_PER_CHUNK = 1 << 16
_WINDOWS_PER_FRAGMENT = 256
_PASSAGE_SCHEMA = "doc_id long, start int, data binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, fragments_per_anchor: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id``, or a smaller start offset in the same document. Occurrences
    may overlap, never cross documents, and are matched on the original input. Returns one row per document with
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, each with ``start`` and exclusive ``end``) and
    ``kept`` (the remaining bytes; a span boundary may split a multi-byte character).

    ``fragments_per_anchor`` caps how many fragments a task must sort together; it does not affect the result.

    Null text is treated as empty, texts under ``length`` bytes are unchanged, and long texts are searched in full.
    Among identical texts, the one with the smallest id is kept. Rows with a null id are dropped, and duplicate ids
    are resolved by taking the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    if not 8 <= length <= 1000 or not 1 <= fragments_per_anchor <= 5000:
        raise ValueError(
            "length must be from 8 to 1000, and fragments_per_anchor from 1 to 5000"
        )
    corpus = select_texts(docs)
    unique_ranges = checkpoint_and_release_shuffles(
        unique_anchor_ranges(extract_anchors(corpus, partial(_extract_anchors, length)))
    )
    passages = checkpoint_and_release_shuffles(
        map_rows(
            with_position_arrays(corpus, unique_ranges),
            partial(_extract_shared_passages, length),
            _PASSAGE_SCHEMA,
        )
    )
    fragments = (
        _build_fragments(passages, length, fragments_per_anchor)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    first_occurrences = map_partitions(
        fragments, partial(_sort_blocks, length), "doc_id long, firsts int, stops int"
    )
    first_ranges = first_occurrences.union(
        unique_ranges.select("doc_id", F.inline(F.arrays_zip("firsts", "stops")))
    )
    first_ranges = checkpoint_and_release_shuffles(
        first_ranges.groupBy("doc_id").agg(
            *merge_adjacent_ranges(F.col("firsts"), F.col("stops"))
        )
    )
    schema = "doc_id long, n_bytes long, start array<int>, end array<int>, kept binary"
    deduplicated = map_rows(
        with_position_arrays(corpus, first_ranges),
        partial(_remove_duplicate_spans, length),
        schema,
    )
    return deduplicated.select(
        "doc_id", "n_bytes", F.arrays_zip("start", "end").alias("spans"), "kept"
    )


def _build_fragments(
    passages: DataFrame, length: int, max_per_anchor: int
) -> DataFrame:
    """Return the earliest occurrence of each distinct fragment, with at most ``max_per_anchor`` per anchor.

    A phrase that occurs in many contexts makes its anchor a skewed key. Those fragments are split again using
    longer anchors, falling back to the hash of the full window, which only identical windows share.
    """
    fragment_dfs = []
    for size in _anchor_sizes(length):
        raw_fragments = map_rows(
            passages,
            partial(_split_into_fragments, length, size),
            f"anchor long, {_PASSAGE_SCHEMA}",
        )
        distinct = raw_fragments.groupBy("anchor", "data").agg(
            F.min(F.struct("doc_id", "start")).alias("place")
        )
        fragments = checkpoint_and_release_shuffles(
            distinct.select("anchor", "place.*", "data")
        )
        skewed_anchors = (
            fragments.groupBy("anchor").count().filter(F.col("count") > max_per_anchor)
        )
        if (
            size == length
            or (
                skewed_anchors := checkpoint_and_release_shuffles(skewed_anchors)
            ).isEmpty()
        ):
            break
        fragment_dfs.append(
            size_aware_join(fragments, skewed_anchors, ["anchor"], "left_anti")
        )
        passages = size_aware_join(
            fragments, skewed_anchors, ["anchor"], "left_semi"
        ).drop("anchor")
    return union_by_name([*fragment_dfs, fragments])


def _anchor_sizes(length: int) -> list[int]:
    return sorted({max(length * percent // 100, 8) for percent in (32, 72, 100)})


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Hash the ``size``-byte substring at each position."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    width = 8
    while True:
        mixed = hashes * GOLDEN_RATIO
        if not (step := min(width, size - width)):
            return mixed.view(np.int64)
        mixed ^= mixed >> 32
        hashes = mixed[:-step] + hashes[step:]
        width = width + step


def _window_minimizers(hashes: np.ndarray, hashes_per_window: int) -> np.ndarray:
    """Return each window's anchor: the minimum of ``hashes_per_window`` consecutive hashes."""
    minima, width = hashes, 1
    while step := min(width, hashes_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima


def _pieces(
    data: bytes, length: int, first: int, stop: int, max_windows: int
) -> Iterator[tuple[int, bytes]]:
    """Split a window range into chunks of at most ``max_windows``, yielding each chunk's offset and bytes."""
    for offset in range(first, stop, max_windows):
        yield offset, data[offset : min(offset + max_windows, stop) + length - 1]


def _extract_anchors(length: int, doc_id: int, text: str) -> Iterator[tuple]:
    data = text.encode()
    size = _anchor_sizes(length)[0]
    for offset, chunk in _pieces(
        data, length, 0, len(data) - length + 1, _WINDOWS_PER_CHUNK
    ):
        hashes = _hash_substrings(chunk, size)
        hashes_per_window = length - size + 1
        anchors = _window_minimizers(hashes, hashes_per_window)
        firsts, stops = find_equal_runs(anchors)
        # Periodic text repeats within a range: the hash entering a window equals its current anchor.
        # Emit those ranges twice so that the anchor is not treated as unique.
        if (anchor_recurs := hashes[hashes_per_window:] == anchors[:-1]).any():
            periodic_runs = np.unique(
                stops.searchsorted(np.flatnonzero(anchor_recurs), "right")
            )
            firsts = np.append(firsts, firsts[periodic_runs])
            stops = np.append(stops, stops[periodic_runs])
        yield doc_id, anchors[firsts], offset + firsts, offset + stops


def _extract_shared_passages(
    length: int, doc_id: int, text: str, firsts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    data = text.encode()
    for first, stop in zip(*find_gaps(firsts, stops, len(data) - length + 1)):
        for offset, passage in _pieces(data, length, first, stop, _WINDOWS_PER_CHUNK):
            yield doc_id, offset, passage


def _split_into_fragments(
    length: int, size: int, doc_id: int, start: int, data: bytes
) -> Iterator[tuple]:
    anchors = _window_minimizers(_hash_substrings(data, size), length - size + 1)
    firsts, stops = find_equal_runs(anchors)
    for anchor, first, stop in zip(
        anchors[firsts].tolist(), firsts.tolist(), stops.tolist()
    ):
        for offset, fragment in _pieces(
            data, length, first, stop, _WINDOWS_PER_FRAGMENT
        ):
            yield anchor, doc_id, start + offset, fragment


def _sort_blocks(length: int, fragments: Iterator[tuple]) -> Iterator[tuple]:
    block, block_bytes = [], 0
    for _, group in groupby(fragments, itemgetter(0)):
        for _, doc_id, start, data in group:
            block.append((doc_id, start, data))
            block_bytes += len(data)
        if block_bytes >= _BLOCK_BYTES:
            yield from _find_first_occurrences(block, length)
            block, block_bytes = [], 0
    if block:
        yield from _find_first_occurrences(block, length)


def _find_first_occurrences(block: list[tuple], length: int) -> Iterator[tuple]:
    """Return the ranges of windows that have no earlier duplicate.

    Fragments are concatenated in corpus order, so the smallest position is the earliest occurrence.
    """
    doc_ids, starts, fragments = zip(*sorted(block))
    text = b"".join(fragments)
    sizes = np.fromiter(map(len, fragments), np.int64)
    window_counts = sizes - (length - 1)
    window_starts = np.arange(window_counts.sum()) + np.arange(len(fragments)).repeat(
        window_counts
    ) * (length - 1)
    is_first = np.zeros(len(text), bool)
    for suffixes in sorted_buckets(text, window_starts):
        group_starts = np.flatnonzero(
            ~shares_prefix_with_previous(text, suffixes, length)
        )
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    firsts, stops = find_equal_runs(is_first)
    firsts, stops, offsets = (
        firsts[is_first[firsts]],
        stops[is_first[firsts]],
        sizes.cumsum() - sizes,
    )
    fragment_indices = np.searchsorted(offsets, firsts, "right") - 1
    shifts = (np.array(starts) - offsets)[fragment_indices]
    return zip(
        np.array(doc_ids)[fragment_indices].tolist(),
        (firsts + shifts).tolist(),
        (stops + shifts).tolist(),
    )


def _remove_duplicate_spans(
    length: int, doc_id: int, text: str, firsts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    data = text.encode()
    starts, ends = covered_ranges(
        *find_gaps(firsts, stops, len(data) - length + 1), length
    )
    deduplicated = b"".join(
        data[first:stop] for first, stop in zip(*find_gaps(starts, ends, len(data)))
    )
    yield doc_id, len(data), starts, ends, deduplicated
