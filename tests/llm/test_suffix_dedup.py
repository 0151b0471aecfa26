from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import jobs
from airledger.llm.suffix_array import DIFFERENCE_COVER, PERIOD, sorted_buckets
from airledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_overlapping_texts,
    make_random_text,
    read_sample_texts,
)

REPEATED_RUNS = st.lists(
    st.tuples(st.text("ab\0é", max_size=5), st.integers(1, 60)), max_size=6
)


def test_difference_cover_yields_each_nonzero_difference_once():
    assert sorted(
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER if a != b
    ) == list(range(1, PERIOD))


@settings(deadline=None)
@given(REPEATED_RUNS, st.integers(1, 3), st.integers(1, 200))
def test_concatenated_buckets_equal_suffix_array(runs, stride, bucket_size):
    text = "".join(fragment * count for fragment, count in runs).encode() * 2
    positions = np.arange(0, len(text), stride)
    actual = [
        position
        for bucket in sorted_buckets(text, positions, bucket_size)
        for position in bucket
    ]
    assert actual == sorted(positions, key=lambda position: text[position:])


def test_buckets_stay_below_twice_target_size():
    text = make_random_text(1, 20_000).encode()
    assert max(map(len, sorted_buckets(text, np.arange(len(text)), 8192))) < 2 * 8192


@pytest.mark.parametrize(
    "length, fragments_per_anchor", [(100, 2000), (100, 1), (12, 3)]
)
def test_removed_bytes_match_brute_force(spark, length, fragments_per_anchor):
    texts = make_overlapping_texts(length + fragments_per_anchor, 120)
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    rows_by_id = index_by_id(
        remove_repeated_bytes(
            make_documents_df(spark, texts), length, fragments_per_anchor
        )
    )
    assert rows_by_id == {
        doc_id: (
            doc_id,
            len(mask),
            brute_force.find_marked_spans(mask),
            bytes(brute_force.drop_marked(bytes_by_id[doc_id], mask)),
        )
        for doc_id, mask in brute_force.mark_duplicates(bytes_by_id, length).items()
    }


def test_repeats_require_min_length_and_never_cross_document_boundaries(spark):
    text_a, text_b = (
        make_random_text(seed, 200, list("abcdefgh"))[:100] for seed in (1, 2)
    )
    texts = {
        1: text_a,
        2: f"<{text_a[:99]}>",
        3: f"<{text_a}>",
        4: text_b[:50],
        5: text_b[50:],
        6: text_b,
        7: "z" * 101,
    }
    spans = {
        doc_id: row.spans
        for doc_id, row in index_by_id(
            remove_repeated_bytes(make_documents_df(spark, texts))
        ).items()
    }
    assert spans == {1: [], 2: [], 3: [(0, 101)], 4: [], 5: [], 6: [], 7: [(1, 101)]}


def test_sample_report_matches_brute_force(spark, sample_dir):
    bytes_by_id = {
        doc_id: text.encode() for doc_id, text in read_sample_texts(sample_dir).items()
    }
    rows_by_id = index_by_id(jobs.repeated_bytes(spark, sample_dir))
    for doc_id, mask in brute_force.mark_duplicates(bytes_by_id, 100).items():
        digest = sha256(
            bytes(brute_force.drop_marked(bytes_by_id[doc_id], mask))
        ).hexdigest()
        assert rows_by_id.pop(doc_id) == (
            doc_id,
            len(mask),
            sum(mask),
            len(brute_force.find_marked_spans(mask)),
            digest,
        )
    assert not rows_by_id
