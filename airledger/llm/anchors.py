"""Prefilter shared by byte-level and word-level deduplication that rules out text that cannot be a duplicate.

A *window* is a fixed-length sequence of bytes or words, identified by its start offset. Its *anchor* (minimizer)
is the minimum hash of its shorter n-grams. Identical windows have identical anchors, so a window whose
anchor is unique in the corpus is also unique. Adjacent windows usually share an anchor and are
grouped into a range from ``first`` (inclusive) to ``stop`` (exclusive).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import map_rows

Ranges = tuple[np.ndarray, np.ndarray]


def extract_anchors(
    corpus: DataFrame, anchor_fn: Callable[[int, str], Iterable[tuple]]
) -> DataFrame:
    """Return ``doc_id``, ``anchor`` and ``range`` rows from the anchors, starts and stops that ``anchor_fn`` yields.

    This is the step with the most rows, so each range is packed into one long, with its start in the upper 32 bits.
    """

    def emit_packed_anchors(doc_id: int, text: str) -> Iterator[tuple]:
        for _, anchors, starts, stops in anchor_fn(doc_id, text):
            yield doc_id, anchors, starts.astype(np.int64) << 32 | stops

    arrays = map_rows(
        corpus,
        emit_packed_anchors,
        "doc_id long, anchor array<long>, range array<long>",
    )
    return arrays.select("doc_id", F.inline(F.arrays_zip("anchor", "range")))


def unique_anchor_ranges(anchors: DataFrame) -> DataFrame:
    """Return each document's ``firsts`` and ``stops`` for anchors that occur exactly once.

    A unique anchor's group contains only its own row, so no join is needed and frequent anchors cause no skew.
    """
    location_aggs = F.min("doc_id").alias("doc_id"), F.min("range").alias("range")
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("count"), *location_aggs)
        .filter("count = 1")
    )
    return unique_anchors.groupBy("doc_id").agg(*_merge_packed_ranges(F.col("range")))


def first_occurrence_ranges(anchors: DataFrame) -> DataFrame:
    """Like :func:`unique_anchor_ranges`, plus ``leading``: the start of each repeated anchor's first occurrence.

    The anchors must come from :func:`deduplicate_anchors`. The minimum ``doc_id`` then identifies the first
    occurrence, which lets Spark use hash aggregation instead of sort aggregation.
    """
    location_aggs = F.min("doc_id").alias("doc_id"), F.min_by("range", "doc_id").alias(
        "range"
    )
    first_occurrences = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"), *location_aggs
    )
    is_unique = (F.col("count") == 1) & (
        _unpack_start(F.col("range")) < _unpack_stop(F.col("range"))
    )
    leading = F.sort_array(
        F.collect_list(F.when(~is_unique, _unpack_start(F.col("range"))))
    ).alias("leading")
    return first_occurrences.groupBy("doc_id").agg(
        *_merge_packed_ranges(F.when(is_unique, F.col("range"))), leading
    )


def deduplicate_anchors(
    anchors: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the first occurrence of each anchor in a text. Anchors repeated within the text get an empty range."""
    if len(set(anchors.tolist())) == len(anchors):
        return anchors, starts, stops
    distinct, indices, counts = np.unique(
        anchors, return_index=True, return_counts=True
    )
    return (
        distinct,
        starts[indices],
        np.where(counts == 1, stops[indices], starts[indices]),
    )


def merge_adjacent_ranges(start: Column, stop: Column) -> list[Column]:
    """Aggregate a document's disjoint ranges into sorted ``firsts`` and ``stops`` arrays, merging adjacent ranges."""
    return _merge_packed_ranges(F.shiftleft(start.cast("long"), 32) + stop)


def _merge_packed_ranges(packed: Column) -> list[Column]:
    starts, stops = (
        F.transform(F.collect_list(packed), unpack)
        for unpack in (_unpack_start, _unpack_stop)
    )
    return [
        F.sort_array(F.array_except(starts, stops)).alias("firsts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    ]


def _unpack_start(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def _unpack_stop(packed: Column) -> Column:
    return packed.bitwiseAND(0xFFFFFFFF).cast("int")


def with_position_arrays(corpus: DataFrame, positions: DataFrame) -> DataFrame:
    """Left join position arrays to the corpus on ``doc_id``, using empty arrays for unmatched documents."""
    filled = {
        name: F.coalesce(name, F.array().cast("array<int>"))
        for name in positions.columns
        if name != "doc_id"
    }
    return corpus.join(positions, "doc_id", "left").withColumns(filled)


def find_equal_runs(values: np.ndarray) -> Ranges:
    """Return the ranges of consecutive equal values in a non-empty array."""
    change_points = np.flatnonzero(values[1:] != values[:-1]) + 1
    bounds = np.concatenate(([0], change_points, [len(values)]), dtype=np.int32)
    return bounds[:-1], bounds[1:]


def find_gaps(starts: np.ndarray, stops: np.ndarray, count: int) -> Ranges:
    """Return the parts of ``[0, count)`` not covered by the given sorted, disjoint ranges."""
    gap_starts = np.concatenate(([0], stops), dtype=np.int32)
    gap_stops = np.concatenate((starts, [count]), dtype=np.int32)
    return gap_starts[gap_starts < gap_stops], gap_stops[gap_starts < gap_stops]


def covered_ranges(starts: np.ndarray, stops: np.ndarray, window_size: int) -> Ranges:
    """Convert sorted, disjoint ranges of windows into the merged byte or word ranges they cover."""
    ends = stops + (window_size - 1)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
