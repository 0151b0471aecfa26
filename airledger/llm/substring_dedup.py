"""Word-level substring deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one short n-gram, the *seed*, from every window, and
identical windows select the same seed. Each occurrence of a seed is joined to its earliest occurrence, and the
match is extended in both directions by comparing words. Adjacent matches are merged into maximal repeats.
Identical passages are deduplicated first, so only the earliest copy contributes its seeds to the join.

Joining only to the earliest occurrence keeps the join size linear, but two later occurrences may share a longer
match with each other than with the earliest. In that case both mismatch at the same word, so the seed is
expanded to include that word and the windows containing it are joined again in the next iteration. A seed cannot
exceed its window, which bounds the number of iterations; little text remains after the first.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.anchors import (
    extract_anchors,
    merge_adjacent_ranges,
    covered_ranges,
    find_equal_runs,
    first_occurrence_ranges,
    find_gaps,
    deduplicate_anchors,
    with_position_arrays,
)
from airledger.llm.corpus import select_texts
from airledger.llm.hashing import karp_rabin, word_hashes
from airledger.llm.tasks import map_rows
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.sources.scratch import checkpoint_and_release_shuffles

# Columns describing a seed occurrence. ``context`` holds the words of the windows that selected the seed and
# begins at word offset ``start`` in the document. ``seed`` is the seed's word offset within the context. Periodic
# text repeats the same context; only the first is joined, and its ``echo`` column counts the windows of the rest.
_OCCURRENCE_COLUMNS = ("doc_id", "start", "seed", "context")


def find_maximal_repeats(
    docs: DataFrame, length: int = 20, seed_words: int = 6
) -> DataFrame:
    """Find repeated spans of at least ``length`` words, each paired with an earlier occurrence.

    Returns ``doc_id``, ``start``, ``end`` (exclusive), ``source_id`` and ``source_start``, with offsets in words.
    A span extends as long as its source windows are contiguous, so spans with different sources may overlap.
    ``seed_words`` does not affect which words are covered: longer seeds produce fewer chance matches, but more
    seeds are selected. Edge cases are handled as in :func:`remove_repeated_words`.
    """
    matches = _find_matches(select_texts(docs), length, seed_words)
    merged = matches.groupBy("doc_id", "source_id", "shift").agg(
        *merge_adjacent_ranges(F.col("first"), F.col("stop"))
    )
    return merged.select(
        "doc_id", "source_id", "shift", F.inline(F.arrays_zip("firsts", "stops"))
    ).select(
        "doc_id",
        F.col("firsts").alias("start"),
        (F.col("stops") + (length - 1)).alias("end"),
        "source_id",
        (F.col("firsts") + F.col("shift")).alias("source_start"),
    )


def remove_repeated_words(
    docs: DataFrame, length: int = 20, seed_words: int = 6
) -> DataFrame:
    """Remove every word in a ``length``-word span that also occurs earlier (see :func:`find_maximal_repeats`).

    An earlier occurrence has a smaller ``doc_id``, or a smaller start offset in the same document. Words are
    compared on the original input, without normalization. Returns one row per document with ``doc_id``,
    ``n_words``, ``spans`` (the removed word ranges, each with ``start`` and exclusive ``end``) and ``text``,
    in which the remaining words keep their trailing whitespace.

    Null text is treated as empty, texts under ``length`` words are unchanged, and long texts are searched in full.
    Among identical texts, the one with the smallest id is kept. Rows with a null id are dropped, and duplicate ids
    are resolved by taking the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    repeats = find_maximal_repeats(docs, length, seed_words)
    repeated_windows = checkpoint_and_release_shuffles(
        repeats.groupBy("doc_id").agg(
            *merge_adjacent_ranges(F.col("start"), F.col("end") - (length - 1))
        )
    )
    schema = "doc_id long, n_words long, start array<int>, end array<int>, text string"
    deduplicated = map_rows(
        with_position_arrays(select_texts(docs), repeated_windows),
        partial(_remove_repeats, length),
        schema,
    )
    return deduplicated.select(
        "doc_id", "n_words", F.arrays_zip("start", "end").alias("spans"), "text"
    )


def _find_matches(corpus: DataFrame, length: int, seed_words: int) -> DataFrame:
    """Find disjoint ranges of repeated windows. Each occurs earlier in ``source_id``, offset by ``shift`` words."""
    if not 1 <= seed_words <= length:
        raise ValueError("seed_words must be from 1 to length")
    first_ranges = checkpoint_and_release_shuffles(
        first_occurrence_ranges(
            extract_anchors(corpus, partial(_emit_anchors, length, seed_words))
        )
    )
    schema = "doc_id long, start int, stop int, passage binary, leading array<int>"
    passages, duplicates = _deduplicate_passages(
        map_rows(
            with_position_arrays(corpus, first_ranges),
            partial(_extract_shared_passages, length),
            schema,
        )
    )

    def extract_occurrences(df: DataFrame, leading: bool) -> DataFrame:
        occurrence_schema = "anchor long, doc_id long, start int, seed int, context string, windows int, echo int"
        return map_rows(
            df,
            partial(_extract_contexts, length, seed_words, leading),
            occurrence_schema,
        )

    candidates = extract_occurrences(passages, leading=False)
    earliest = extract_occurrences(passages.filter(F.size("leading") > 0), leading=True)
    earliest = earliest.select("anchor", F.struct(*_OCCURRENCE_COLUMNS).alias("source"))
    match_dfs = [duplicates]
    while True:
        pairs = skew_aware_join(candidates, earliest, ["anchor"], "inner").filter(
            F.struct(*_OCCURRENCE_COLUMNS) != F.col("source")
        )
        extended = checkpoint_and_release_shuffles(_extend_seeds(pairs, length))
        match_dfs.append(_explode_structs(extended, "match", "echo"))
        candidates = _explode_structs(extended, "before", "after")
        if candidates.isEmpty():
            return union_by_name(match_dfs)
        sort_key = F.struct("doc_id", F.col("start") + F.col("seed"), "start")
        earliest = candidates.groupBy("anchor").agg(
            F.min_by(F.struct(*_OCCURRENCE_COLUMNS), sort_key).alias("source")
        )


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest copy of each passage, and its duplicates as matches that need no seed extension."""
    passages = checkpoint_and_release_shuffles(
        passages.withColumn("digest", F.unhex(F.sha2("passage", 256)))
    )
    earliest = F.min(F.struct("doc_id", "start", "passage", "leading")).alias("source")
    distinct = checkpoint_and_release_shuffles(
        passages.groupBy("digest").agg(earliest, F.count("*").alias("count"))
    )
    sources = distinct.filter("count > 1").selectExpr(
        "digest", "source.doc_id AS source_id", "source.start AS origin"
    )
    duplicates = skew_aware_join(
        passages.select("digest", "doc_id", "start", "stop"),
        sources,
        ["digest"],
        "inner",
    )
    duplicates = duplicates.selectExpr(
        "doc_id", "start AS first", "stop", "source_id", "origin - start AS shift"
    )
    return distinct.select("source.*"), duplicates.filter(
        "doc_id != source_id OR shift != 0"
    )


def _extend_seeds(pairs: DataFrame, length: int) -> DataFrame:
    """Extend each seed in both directions.

    ``match`` and ``echo`` hold the matched windows; ``before`` and ``after`` hold the unmatched ones.
    """
    words = F.col("words")
    source_words = F.col("others")
    seed = F.col("seed")
    source_seed = F.col("source.seed")
    start = F.col("start")
    num_windows = F.col("windows")
    low = F.col("low")
    high = F.col("high")
    is_identical = (F.col("context") == F.col("source.context")) & (seed == source_seed)
    left_length = _common_prefix_length(
        F.reverse(F.slice(words, 1, seed)),
        F.reverse(F.slice(source_words, 1, source_seed)),
    )
    right_length = _common_prefix_length(
        F.slice(words, seed + 1, length), F.slice(source_words, source_seed + 1, length)
    )
    extended = pairs.withColumn("words", F.when(~is_identical, F.split("context", " ")))
    extended = extended.withColumn(
        "others", F.when(~is_identical, F.split("source.context", " "))
    )
    extended = extended.withColumn(
        "low", F.when(is_identical, 0).otherwise(seed - left_length)
    )
    extended = extended.withColumn(
        "high",
        F.when(is_identical, num_windows + (length - 1)).otherwise(seed + right_length),
    )

    def build_match(
        first: Column, stop: Column, source_id_col: str, shift: Column
    ) -> Column:
        bounds = (start + first).alias("first"), (start + stop).alias("stop")
        source = F.col(source_id_col).alias("source_id"), shift.alias("shift")
        return F.when(first < stop, F.struct("doc_id", *bounds, *source))

    def reseed_windows(mismatch: Column, first: Column, stop: Column) -> Column:
        """Build an occurrence for windows ``[first, stop)`` whose seed includes the word at ``mismatch``."""
        occurrence = F.struct(
            F.xxhash64("anchor", mismatch - seed, F.get(words, mismatch)).alias(
                "anchor"
            ),
            "doc_id",
            (start + first).alias("start"),
            (seed - first).alias("seed"),
            F.array_join(
                F.slice(words, first + 1, stop - first + (length - 1)), " "
            ).alias("context"),
            (stop - first).alias("windows"),
            F.lit(0).alias("echo"),
        )
        return F.when(first < stop, occurrence)

    stop = high - (length - 1)
    return extended.select(
        build_match(
            low,
            stop,
            "source.doc_id",
            F.col("source.start") + source_seed - start - seed,
        ).alias("match"),
        build_match(
            num_windows, num_windows + F.col("echo"), "doc_id", -num_windows
        ).alias("echo"),
        reseed_windows(low - 1, F.lit(0), F.least(low, num_windows)).alias("before"),
        reseed_windows(high, F.greatest(low, stop), num_windows).alias("after"),
    )


def _explode_structs(df: DataFrame, *struct_cols: str) -> DataFrame:
    return df.select(F.inline(F.array(*struct_cols))).filter(
        F.col("doc_id").isNotNull()
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _winnow(words: list[bytes], length: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Return each selected seed's hash, the start and stop of the windows that select it, and its position."""
    seed_hashes = karp_rabin(word_hashes(words), seed_words).view(np.int64)
    shape = len(words) - length + 1, length - seed_words + 1
    positions = np.ndarray(shape, np.int64, seed_hashes, strides=(8, 8)).argmin(axis=1)
    positions += np.arange(len(positions))
    firsts, stops = find_equal_runs(positions)
    return seed_hashes[positions[firsts]], firsts, stops, positions[firsts]


def _emit_anchors(
    length: int, seed_words: int, doc_id: int, text: str
) -> Iterator[tuple]:
    if len(words := text.encode().split()) >= length:
        yield doc_id, *deduplicate_anchors(*_winnow(words, length, seed_words)[:3])


def _extract_shared_passages(
    length: int,
    doc_id: int,
    text: str,
    firsts: np.ndarray,
    stops: np.ndarray,
    leading: np.ndarray,
) -> Iterator[tuple]:
    words = text.encode().split()
    for first, stop in zip(*find_gaps(firsts, stops, len(words) - length + 1)):
        passage_leading = leading[slice(*leading.searchsorted([first, stop]))]
        yield doc_id, first, stop, b" ".join(
            words[first : stop + length - 1]
        ), passage_leading


def _extract_contexts(
    length: int,
    seed_words: int,
    wanted: bool,
    doc_id: int,
    start: int,
    passage: bytes,
    leading: np.ndarray,
) -> Iterator[tuple]:
    words = passage.split()
    leading_positions = set(leading.tolist())
    seeds = zip(*(values.tolist() for values in _winnow(words, length, seed_words)))
    occurrences = (
        (
            start + first in leading_positions,
            anchor,
            seed_position - first,
            words[first : stop + length - 1],
        )
        for anchor, first, stop, seed_position in seeds
    )
    position = start
    for (is_leading, anchor, seed_offset, context), group in groupby(occurrences):
        num_windows = len(context) - length + 1
        num_copies = sum(1 for _ in group)
        if is_leading == wanted:
            yield anchor, doc_id, position, seed_offset, b" ".join(
                context
            ), num_windows, (num_copies - 1) * num_windows
        position += num_copies * num_windows


def _remove_repeats(
    length: int, doc_id: int, text: str, firsts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    data = text.encode()
    codes = np.frombuffer(b" " + data, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(data)
    )
    starts, ends = covered_ranges(firsts, stops, length)
    deduplicated = b"".join(
        data[first:stop]
        for first, stop in zip(*find_gaps(offsets[starts], offsets[ends], len(data)))
    )
    yield doc_id, len(offsets) - 1, starts, ends, deduplicated
