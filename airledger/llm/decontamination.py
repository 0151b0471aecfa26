"""Detect documents that contain benchmark items, even if the sentences are reordered or scattered.

Documents and items are joined on *seeds*, the hashes of their n-grams of ``min_match`` tokens. Pairs that
share enough seeds to reach the threshold are compared by greedy string tiling (see ``tiling``). Coverage is the
fraction of the item's tokens covered by tiles. Tokens are case-insensitive runs of letters and digits, so
changes to punctuation and layout do not hide a match.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import sanitize_text, select_texts, exclude_documents
from airledger.llm.hashing import karp_rabin, word_hashes
from airledger.llm.tasks import map_rows
from airledger.llm.tiling import find_greedy_tiles
from airledger.operators.joins import skew_aware_join, size_aware_join
from airledger.sources.scratch import checkpoint, checkpoint_and_release_shuffles

_SEPARATORS = re.compile(r"[^\w ]+")
# Kana and Han characters are written without spaces, so each counts as one token.
_CJK_CHARACTERS = re.compile("[\u3040-\u30ff\u3400-\u9fff]")
# Seeds that occur more often than this in the benchmark are likely boilerplate.
_COMMON_SEED_THRESHOLD = 8
_ITEM_BATCH_SIZE = 1000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Find all (document, benchmark item) pairs where the item's coverage is at least ``threshold``.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (``item_start``, ``doc_start`` and ``length``, in
    tokens, longest first). Items are deduplicated by text, keeping the smallest id; items with a null id
    are still searched for. Items with null text or fewer than ``min_match`` tokens never match.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be 1 or more, and threshold above 0 and at most 1"
        )
    corpus = select_texts(docs)
    items = benchmark.groupBy(sanitize_text("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = checkpoint(items.withColumn("item", F.monotonically_increasing_id()))

    seeds = map_rows(
        corpus,
        partial(_emit_distinct_seeds, min_match),
        "doc_id long, seeds array<long>",
    )
    seeds = seeds.select("doc_id", F.explode("seeds").alias("seed"))
    matches = size_aware_join(
        seeds, _build_seed_index(items, min_match, threshold), ["seed"], "inner"
    )
    candidates = (
        matches.groupBy("doc_id", "item", "needed")
        .count()
        .filter("count >= needed")
        .select("doc_id", "item")
    )

    # Batch the items so a document containing an entire benchmark is read once per batch, not once per item.
    batch = F.floor(
        F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
        / _ITEM_BATCH_SIZE
    )
    candidates = skew_aware_join(
        candidates.withColumn("batch", batch), items, ["item"], "inner"
    ).groupBy("doc_id", "batch")
    batches = checkpoint_and_release_shuffles(
        candidates.agg(F.collect_list(F.struct("item", "item_text")).alias("items"))
    )
    pairs = size_aware_join(corpus, batches, ["doc_id"], "inner")
    pairs = pairs.select("doc_id", "text", "items.item", "items.item_text")
    schema = "doc_id long, item long, coverage double, item_start array<int>, doc_start array<int>, length array<int>"
    leaks = map_rows(pairs, partial(_tile_document, min_match, threshold), schema)
    return skew_aware_join(leaks, items.select("item", "item_id"), ["item"]).select(
        "doc_id",
        "item_id",
        "coverage",
        F.arrays_zip("item_start", "doc_start", "length").alias("tiles"),
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the top leak's ``item_id`` and ``coverage`` (or nulls) per document.

    Coverage ties go to the smallest item id. Null or empty texts are clean, long texts are searched in full,
    and duplicate texts are scored separately. Null ids are dropped, duplicate ids keep the greatest text, and
    other columns are not read. An empty table returns no rows, and an empty benchmark produces no leaks.
    """
    leaks = find_leaks(docs, benchmark, min_match, threshold)
    item_id = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id"))
    top_leaks = leaks.groupBy("doc_id").agg(
        item_id.alias("item_id"), F.max("coverage").alias("coverage")
    )
    scored = select_texts(docs).select("doc_id").join(top_leaks, "doc_id", "left")
    return scored.select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, min_match, threshold))


def tokens_of(text: str) -> list[bytes]:
    """Normalize and tokenize text for matching."""
    normalized = _SEPARATORS.sub(" ", unicodedata.normalize("NFKC", text).casefold())
    return (
        (
            normalized
            if normalized.isascii()
            else _CJK_CHARACTERS.sub(r" \g<0> ", normalized)
        )
        .encode()
        .split()
    )


def _build_seed_index(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Build an inverted index of ``seed``, ``item`` and ``needed``, the number of the item's rows a leak must match.

    Boilerplate shared by many items and documents would cause a join explosion. Such seeds are omitted and assumed
    to match, as long as they cannot reach the threshold on their own, so there are no false negatives.
    """
    schema = "item long, seeds array<long>"
    seeds = map_rows(
        items.select("item", "item_text"), partial(_emit_all_seeds, min_match), schema
    )
    seeds = seeds.select("item", F.posexplode("seeds").alias("at", "seed"))
    with_counts = skew_aware_join(seeds, seeds.groupBy("seed").count(), ["seed"])
    item_seeds = with_counts.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("at", "seed", "count"))).alias("seeds")
    )
    item_seeds = item_seeds.select("item", "seeds.seed", "seeds.count")
    return checkpoint_and_release_shuffles(
        map_rows(
            item_seeds,
            partial(_emit_selective_seeds, min_match, threshold),
            "seed long, item long, needed int",
        )
    )


def _hash_seeds(tokens: list[bytes], min_match: int) -> np.ndarray:
    return karp_rabin(word_hashes(tokens), min_match).view(np.int64)


def _emit_all_seeds(min_match: int, item: int, text: str) -> Iterator[tuple]:
    yield item, _hash_seeds(tokens_of(text), min_match)


def _emit_distinct_seeds(min_match: int, doc_id: int, text: str) -> Iterator[tuple]:
    if len(seeds := np.sort(_hash_seeds(tokens_of(text), min_match))):
        yield doc_id, seeds[np.append(True, seeds[1:] != seeds[:-1])]


def _min_matching_tokens(token_count: int, threshold: float) -> int:
    return max(math.ceil(round(threshold * token_count, 9)), 1)


def _emit_selective_seeds(
    min_match: int, threshold: float, item: int, seeds: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    keep_mask = np.ones(len(seeds), bool)
    assumed_covered = np.zeros(len(seeds) + min_match - 1, bool)
    tokens_needed = _min_matching_tokens(len(assumed_covered), threshold)
    for pos in np.argsort(-counts, kind="stable")[
        : np.count_nonzero(counts > _COMMON_SEED_THRESHOLD)
    ]:
        if (
            newly_covered := min_match
            - np.count_nonzero(assumed_covered[pos : pos + min_match])
        ) < tokens_needed:
            keep_mask[pos], assumed_covered[pos : pos + min_match], tokens_needed = (
                False,
                True,
                tokens_needed - newly_covered,
            )
    for seed in seeds[keep_mask].tolist():
        yield seed, item, math.ceil(tokens_needed / min_match)


def _tile_document(
    min_match: int,
    threshold: float,
    doc_id: int,
    text: str,
    items: np.ndarray,
    item_texts: np.ndarray,
) -> Iterator[tuple]:
    """Tile each item against only the document segments that share its seeds, since tiles cannot occur elsewhere."""
    tokens = tokens_of(text)
    seeds = _hash_seeds(tokens, min_match)
    order = np.argsort(seeds)
    seeds = seeds[order]
    for item, item_tokens in zip(items, map(tokens_of, item_texts)):
        item_seeds = np.unique(_hash_seeds(item_tokens, min_match))
        ranges = zip(
            seeds.searchsorted(item_seeds), seeds.searchsorted(item_seeds, "right")
        )
        starts = np.concatenate([order[start:stop] for start, stop in ranges])
        shared = np.unique(starts[:, None] + np.arange(min_match))
        # An empty sentinel token after each segment prevents tiles from spanning segments.
        positions = np.union1d(shared, shared + 1)
        excerpt = [
            tokens[pos] if is_shared else b""
            for pos, is_shared in zip(positions, np.isin(positions, shared))
        ]
        tiles = [
            (item_start, positions[excerpt_start], length)
            for item_start, excerpt_start, length in find_greedy_tiles(
                item_tokens, excerpt, min_match
            )
        ]
        if (
            covered_count := sum(length for _, _, length in tiles)
        ) >= _min_matching_tokens(len(item_tokens), threshold):
            yield doc_id, item, covered_count / len(item_tokens), *zip(*tiles)
