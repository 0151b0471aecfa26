import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm import jobs, packing
from airledger.llm.tokens import unpack_token_ids
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_overlapping_texts,
    read_sample_texts,
)

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5)


def sequence_lengths(chunks: list, max_length: int) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs and chunk offsets are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.length > 0 and chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        list(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@given(COUNTS, st.integers(0, 60))
def test_subset_sum_minimizes_unused_capacity(counts, capacity):
    selected = packing.solve_subset_sum(counts, capacity)
    sums = map(
        sum,
        product(
            *(range(0, length * count + 1, length) for length, count in counts.items())
        ),
    )
    assert selected <= Counter(counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@given(COUNTS)
def test_patterns_use_every_chunk_once(counts):
    used = Counter()
    for pattern, repeats in packing.plan_patterns(counts, 30):
        assert sum(pattern.elements()) <= 30
        used.update(list(pattern.elements()) * repeats)
    assert used == counts


def test_plan_outperforms_first_fit_and_does_not_grow_with_counts():
    large_count = 10**12
    plan = list(
        packing.plan_patterns(
            {7: large_count, 5: large_count, 4: 3 * large_count, 2: large_count}, 13
        )
    )
    assert plan == [({7: 1, 4: 1, 2: 1}, large_count), ({5: 1, 4: 2}, large_count)]


@pytest.mark.parametrize("max_padding", [0, 1])
def test_sequences_contain_every_token_once(spark, vocabulary, token_ids, max_padding):
    texts = (
        make_overlapping_texts(5, 30)
        | {1000 + i: " the" * 39 for i in range(40)}
        | {2000: " the" * 63}
    )
    packed_df = packing.pack_documents(
        make_documents_df(spark, texts), vocabulary, window=64, max_padding=max_padding
    )
    chunks = sorted(packed_df.collect())
    sequences = index_by_id(packing.assemble_sequences(packed_df, 64, pad_id=9))
    reconstructed = defaultdict(list)
    for chunk in chunks:
        ids = sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            chunk.start == len(reconstructed[chunk.doc_id])
            and ids == unpack_token_ids(chunk.ids, 2).tolist()
        )
        reconstructed[chunk.doc_id] += ids
    assert reconstructed == {
        doc_id: [*token_ids(text), 0] for doc_id, text in texts.items()
    }
    lengths = sequence_lengths(chunks, 64)
    assert [sum(row.lengths) for _, row in sorted(sequences.items())] == lengths
    if max_padding:
        assert all(chunk.start % 64 == 0 for chunk in chunks)
    else:
        assert set(lengths[:-1]) == {64}


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks_df = spark.createDataFrame(
        [(0, 0, 3, b"\1\0" * 3), (1, 0, 4, b"\1\0" * 4)],
        "sequence_id long, offset long, length long, ids binary",
    )
    assert sorted(packing.assemble_sequences(chunks_df, 8, pad_id=9).collect()) == [
        (0, [1] * 3 + [9] * 5, [3]),
        (1, [1] * 4, [4]),
    ]


def test_sample_packing_is_efficient_and_independent_of_partitioning(
    spark, sample_dir, token_ids, configure
):
    chunks = sorted(jobs.packed_pieces(spark, sample_dir).collect())
    tokens_by_doc = {
        doc_id: np.array([*token_ids(text), 0], "<u4")
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    for chunk in chunks:
        doc_tokens = tokens_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(doc_tokens),
            zlib.crc32(doc_tokens[chunk.start :][: chunk.length]),
        )
    lengths = sequence_lengths(chunks, 1024)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 1024 * len(lengths)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert sorted(jobs.packed_pieces(spark, sample_dir).collect()) == chunks
