from hashlib import sha256

import pytest

from airledger.llm import jobs
from airledger.llm.corpus import normalize_whitespace
from airledger.llm.substring_dedup import find_maximal_repeats, remove_repeated_words
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_overlapping_texts,
    make_random_text,
    read_sample_texts,
)


@pytest.mark.parametrize("length, seed_words", [(20, 6), (5, 1)])
def test_removed_words_match_brute_force(spark, length, seed_words):
    texts = make_overlapping_texts(length, 120)
    words = {doc_id: brute_force.split_words(text) for doc_id, text in texts.items()}
    rows_by_id = index_by_id(
        remove_repeated_words(make_documents_df(spark, texts), length, seed_words)
    )
    assert {
        doc_id: (row.n_words, row.spans, list(brute_force.split_words(row.text)))
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (
            len(mask),
            brute_force.find_marked_spans(mask),
            brute_force.drop_marked(words[doc_id], mask),
        )
        for doc_id, mask in brute_force.mark_duplicates(words, length).items()
    }
    assert all(
        row.text == (texts[doc_id] or "")
        for doc_id, row in rows_by_id.items()
        if not row.spans
    )


def test_repeats_are_maximal_and_reference_source_when_seed_first_occurs_elsewhere(
    spark,
):
    passage = make_random_text(1, 70)
    phrase = make_random_text(2, 19)
    texts = {
        1: f"a b {passage} c {phrase} d",
        2: f"e f g\n{passage}\th {phrase} i",
        3: f"j {phrase} i k",
        4: f"l {phrase} m",
    }
    assert sorted(find_maximal_repeats(make_documents_df(spark, texts)).collect()) == [
        (2, 3, 73, 1, 2),
        (3, 1, 21, 2, 74),
    ]


def test_periodic_text_yields_single_self_overlapping_repeat(spark):
    repeats_df = find_maximal_repeats(make_documents_df(spark, {1: "again " * 5000}))
    assert repeats_df.collect() == [(1, 1, 5000, 1, 0)]


def test_finds_repeat_within_single_document(spark):
    passage = make_random_text(3, 40)
    repeats_df = find_maximal_repeats(
        make_documents_df(spark, {1: f"a {passage} b c {passage} d"})
    )
    assert repeats_df.collect() == [(1, 43, 83, 1, 1)]


def test_exact_and_partial_duplicates_reference_earliest_document(spark):
    texts = dict.fromkeys(range(2, 200), make_random_text(4, 90)) | {
        200: f"a {make_random_text(4, 30)} b"
    }
    expected = [(doc_id, 0, 90, 2, 0) for doc_id in range(3, 200)] + [
        (200, 1, 31, 2, 0)
    ]
    assert (
        sorted(find_maximal_repeats(make_documents_df(spark, texts)).collect())
        == expected
    )


def test_normalize_whitespace_matches_split_and_join(spark):
    texts = dict(
        enumerate(
            [
                "",
                " ",
                "\n",
                " a",
                "a\t",
                "a b",
                "a  b\r\n c \x0b\x0cd",
                "\0a\xa0 \x1cb\x1f",
            ]
        )
    )
    normalized = dict(
        make_documents_df(spark, texts)
        .select("doc_id", normalize_whitespace("text"))
        .collect()
    )
    assert normalized == {
        doc_id: " ".join(brute_force.split_words(text))
        for doc_id, text in texts.items()
    }


def test_sample_report_matches_brute_force(spark, sample_dir):
    words = {
        doc_id: brute_force.split_words(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    rows_by_id = index_by_id(jobs.repeated_words(spark, sample_dir))
    for doc_id, mask in brute_force.mark_duplicates(words, 20).items():
        digest = sha256(
            " ".join(brute_force.drop_marked(words[doc_id], mask)).encode()
        ).hexdigest()
        assert rows_by_id.pop(doc_id) == (doc_id, len(mask), sum(mask), digest)
    assert not rows_by_id
