"""Near-duplicate detection using SimHash and the pigeonring principle.

Split a fingerprint into m segments arranged in a ring. If two fingerprints differ in at most d bits,
then some segment starts a *chain* whose first l segments differ in at most l * d / m bits, for every l
(Qin and Xiao, "Pigeonring", 2018). With m = 2d + 1 the first two segments must match exactly, so they
serve as the grouping key in Spark. The rest of the chain prunes candidate pairs within a bucket, and the
full Hamming distance is computed only for the remaining pairs.

Members of an oversized bucket differ only in bits outside its key. Those bits form a new ring, and the
bucket is split recursively until every bucket is small. Splitting does not lose any matching pairs.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby, islice, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airledger.llm.corpus import select_texts, exclude_documents
from airledger.llm.tasks import map_partitions, map_rows
from airledger.operators.components import connected_components
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join, size_aware_join
from airledger.sources.scratch import checkpoint, checkpoint_and_release_shuffles

_HASH_SEED = 42
_BATCH_SIZE = 1 << 16
_BUCKET_KEYS = ["ring", "start", "key"]


class Chain(NamedTuple):
    """The mask of bits that must match exactly, and a (mask, maximum Hamming distance) pair for each longer prefix."""

    exact: int
    budgets: list[tuple[int, int]]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, a long with the bits that are set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams with A-Z lowercased, duplicates included. A text with fewer than ``shingle_words``
    words is a single shingle, and a text without words has fingerprint 0.
    """
    return map_rows(
        select_texts(docs),
        partial(_compute_simhash, shingle_words),
        "doc_id long, fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Documents are linked if their fingerprints (see :func:`compute_fingerprints`) differ in at most ``max_distance`` bits.

    Null and blank texts have fingerprint 0 and therefore form one group. Long texts are not truncated. Rows with
    a null id are dropped, duplicate ids are deduplicated by keeping the maximum text, other columns are not read,
    and empty input returns no rows.
    """
    return link_fingerprints(
        checkpoint(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to materialized fingerprints. ``max_bucket_size`` caps buckets without affecting the result."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    nodes = checkpoint_and_release_shuffles(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    members = (
        _assign_buckets(nodes, max_distance, max_bucket_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    roots = connected_components(
        map_partitions(
            members, partial(_link_buckets, max_distance), "node long, root long"
        )
    )
    component = F.coalesce("root", "node").alias("component_id")
    groups = nodes.join(roots, "node", "left").select("fingerprint", component)
    return skew_aware_join(
        fingerprints.select("doc_id", "fingerprint"), groups, ["fingerprint"]
    )


@cache
def chains(ring: int, max_distance: int) -> list[Chain]:
    """Return the chain starting at each segment of ``ring``, which is given as a bitmask."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if ring & bit
    ]
    count = _segment_count(max_distance)
    segments = [
        sum(bits[len(bits) * index // count : len(bits) * (index + 1) // count])
        for index in range(count)
    ]
    ring_chains = []
    for start in range(count):
        rotated = segments[start:] + segments[:start]
        prefixes = [
            (sum(rotated[:length]), length * max_distance // count)
            for length in range(1, count + 1)
        ]
        exact_mask = [mask for mask, budget in prefixes if not budget][-1]
        ring_chains.append(
            Chain(
                exact_mask, [(mask, budget) for mask, budget in prefixes[:-1] if budget]
            )
        )
    return ring_chains


def _segment_count(max_distance: int) -> int:
    return 2 * max_distance + 1


def _compute_simhash(shingle_words: int, doc_id: int, text: str) -> Iterator[tuple]:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    yield doc_id, np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per chain, recursively splitting oversized buckets."""
    schema = "ring long, start int, key long, fingerprint long, node long, rest long"
    pending = nodes.withColumn("rest", F.lit(-1).cast("long"))
    assigned = []
    while True:
        members = map_rows(
            pending.select("fingerprint", "node", "rest"),
            partial(_chain_keys, max_distance),
            schema,
        )
        # A bucket with too few remaining bits to split into segments cannot hold many distinct fingerprints.
        splittable = members.filter(F.bit_count("rest") >= _segment_count(max_distance))
        oversized = checkpoint_and_release_shuffles(
            splittable.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        if oversized.isEmpty():
            return union_by_name([*assigned, members]).drop("rest")
        assigned.append(size_aware_join(members, oversized, _BUCKET_KEYS, "left_anti"))
        pending = checkpoint_and_release_shuffles(
            size_aware_join(members, oversized, _BUCKET_KEYS, "left_semi")
        )


def _chain_keys(
    max_distance: int, fingerprint: int, node: int, ring: int
) -> Iterator[tuple]:
    for start, chain in enumerate(chains(ring, max_distance)):
        yield ring, start, fingerprint & (
            ~ring | chain.exact
        ), fingerprint, node, ring & ~chain.exact


def _link_buckets(max_distance: int, members: Iterator[tuple]) -> Iterator[tuple]:
    for (ring, start), chain_members in groupby(members, itemgetter(0, 1)):
        chain = chains(ring, max_distance)[start]
        batch = []
        for _, _, key, fingerprint, node in chain_members:
            if len(batch) >= _BATCH_SIZE and key != batch[-1][0]:
                yield from _spanning_links(
                    _find_close_pairs(batch, chain, max_distance)
                )
                batch = []
            batch.append((key, fingerprint, node))
        yield from _spanning_links(_find_close_pairs(batch, chain, max_distance))


def _find_close_pairs(
    members: list[tuple], chain: Chain, max_distance: int
) -> Iterator[tuple]:
    """Yield node pairs within ``max_distance``, comparing bucket members at increasing offsets, vectorized over buckets."""
    keys, fingerprints, nodes = np.array(members, np.int64).T
    bucket_ends = keys.searchsorted(keys, "right")
    left = np.arange(len(keys))
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        candidates = left
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for mask, budget in chain.budgets:
            within_budget = (
                np.bitwise_count((diff_bits & mask).view(np.uint64)) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        ]
        yield from zip(nodes[matches].tolist(), nodes[matches + offset].tolist())
        offset += 1


def _spanning_links(pairs: Iterator[tuple]) -> Iterator[tuple]:
    """Reduce pairs to at most one edge per node with union-find, preserving connectivity so dense groups stay linear."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = node = parents.get(parent, parent)
        return node

    for pair in pairs:
        min_root, max_root = sorted(map(find_root, pair))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
