"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full-window chunks and a shorter remainder. Packing depends only on chunk lengths,
so the plan is computed from a length histogram, regardless of corpus size. The plan is a list of patterns,
each with the number of sequences that use it. Chunks are then assigned to positions by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import select_texts
from airledger.llm.frames import with_row_index, stored
from airledger.llm.tasks import map_partitions, map_rows
from airledger.llm.tokens import Vocabulary, unpack_token_ids


class Slot(NamedTuple):
    """The placement of ``pieces`` chunks of equal length, starting at rank ``first_rank``.

    Positions are token offsets into the concatenation of all sequences. Chunks are placed in contiguous groups
    of ``side_by_side``, starting at ``origin`` and repeating every ``stride`` tokens.
    """

    length: int
    first_rank: int
    pieces: int
    origin: int
    side_by_side: int
    stride: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.05,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (as bytes),
    ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset``. If even the best subset of chunks would
    leave more than the fraction ``max_padding`` of a sequence empty, those chunks are split again to fill it;
    set it to 1 to disable this. The result is independent of partitioning.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Chunks of equal length
    are placed in ``doc_id``, ``start`` order. Rows with a null id are dropped, duplicate ids are deduplicated by
    keeping the maximum text, other columns are not read, and empty input returns no rows.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    chunks = stored(
        map_partitions(
            select_texts(docs),
            partial(_chunk_documents, vocabulary, window, end_id),
            schema,
        ),
        "pieces",
    )
    # Safe to collect: there are at most ``window`` distinct lengths, with a few slots each.
    length_counts = dict(chunks.groupBy("length").count().collect())
    slots = plan_slots(length_counts, window, int(max_padding * window))
    slots = docs.sparkSession.createDataFrame(
        slots, ", ".join(f"{name} long" for name in Slot._fields)
    )

    ranked = with_row_index(
        chunks.select("length", "doc_id", "start"),
        ["length", "doc_id", "start"],
        "rank",
    )
    positions = (
        ranked.join(F.broadcast(slots.coalesce(1)), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .selectExpr(
            "doc_id",
            "start",
            "origin + nth DIV side_by_side * stride + nth % side_by_side * length AS at",
        )
    )
    return _split_at_sequence_boundaries(
        chunks.join(positions, ["doc_id", "start"]), window
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``input_ids`` and ``lengths`` (chunk lengths in order).

    A sequence is padded to ``window`` unless its length is a power of two. Use ``lengths`` to distinguish tokens
    from padding and to mask attention across chunks.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    schema = "sequence_id long, input_ids array<int>, lengths array<long>"
    return map_rows(
        grouped.select("sequence_id", "pieces.length", "pieces.ids"),
        partial(_pad_sequence, window, pad_id),
        schema,
    )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts per length that best fill ``capacity``. Lengths listed first are preferred.

    ``reachable`` is a bitset: bit s is set if a subset of the chunks seen so far has total length s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        if max_count := min(count, capacity // length):
            steps.append((length, reachable))
            for _ in range(max_count):
                reachable |= reachable << length & capacity_mask
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_patterns(
    length_counts: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)``. Each pattern is the longest remaining chunk plus the subset that minimizes slack."""
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, window - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining -= {length: count * repeats for length, count in pattern.items()}
        yield pattern, repeats


def plan_slots(
    length_counts: Mapping[int, int], window: int, max_slack: int
) -> list[Slot]:
    """Plan slots for all chunks, ranked by length. Chunks of patterns over ``max_slack`` are concatenated at the end."""
    slots, next_rank, rank_offset = [], {}, 0
    for length in sorted(length_counts):
        next_rank[length], rank_offset = (
            rank_offset,
            rank_offset + length_counts[length],
        )

    def add_slot(
        length: int, chunk_count: int, origin: int, group_size: int, stride: int
    ) -> None:
        slots.append(
            Slot(length, next_rank[length], chunk_count, origin, group_size, stride)
        )
        next_rank[length] += chunk_count

    origin, deferred = 0, Counter()
    for pattern, repeats in plan_patterns(length_counts, window):
        if window - sum(pattern.elements()) > max_slack:
            deferred.update(
                {length: count * repeats for length, count in pattern.items()}
            )
            continue
        offset = 0
        for length, count in pattern.items():
            add_slot(length, count * repeats, origin + offset, count, window)
            offset += count * length
        origin += repeats * window
    for length, count in deferred.items():
        add_slot(length, count, origin, 1, length)
        origin += count * length
    return slots


def _chunk_documents(
    vocabulary: Vocabulary, window: int, end_id: int, docs: Iterator[tuple]
) -> Iterator[tuple]:
    id_bytes = vocabulary.id_bytes
    for doc_id, ids in vocabulary.encode(docs, end_id):
        doc_tokens = len(ids) // id_bytes
        for start in range(0, doc_tokens, window):
            yield doc_id, start, min(window, doc_tokens - start), ids[
                start * id_bytes : (start + window) * id_bytes
            ], doc_tokens


def _split_at_sequence_boundaries(chunks: DataFrame, window: int) -> DataFrame:
    """Split each chunk, starting at global token offset ``at``, into one row per sequence that it overlaps."""
    position = F.col("at")
    length = F.col("length")
    sequence_start = F.col("sequence_id") * window
    begin = F.greatest(position, sequence_start)
    end = F.least(position + length, sequence_start + window)
    id_bytes = F.expr("octet_length(ids) DIV length")
    sequence_ids = F.expr(f"sequence(at DIV {window}, (at + length - 1) DIV {window})")
    return chunks.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (F.col("start") + begin - position).alias("start"),
        (end - begin).alias("length"),
        F.substring(
            "ids",
            ((begin - position) * id_bytes + 1).cast("int"),
            ((end - begin) * id_bytes).cast("int"),
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (begin - sequence_start).alias("offset"),
    )


def _pad_sequence(
    window: int, pad_id: int, sequence_id: int, lengths: np.ndarray, pieces: np.ndarray
) -> Iterator[tuple]:
    packed_ids = b"".join(pieces)
    token_count = int(lengths.sum())
    padding = 0 if token_count.bit_count() == 1 else window - token_count
    ids = unpack_token_ids(packed_ids, len(packed_ids) // token_count).astype(np.int32)
    yield sequence_id, np.pad(ids, (0, padding), constant_values=pad_id), lengths
