"""Edge-case tests for all operators: nulls, duplicate rows, long texts, column name collisions and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.llm import jobs
from tests.llm import brute_force
from tests.llm.odd_tables import LONG, TEXTS, write_edge_case_tables

JOBS = [
    "repeated_bytes",
    "repeated_words",
    "near_duplicates",
    "packed_pieces",
    "stored_tokens",
    "secret_spans",
    "quality_verdicts",
    "benchmark_contamination",
    "predicted_languages",
]


def run_all_jobs(spark, folder: str) -> dict[str, list]:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                JOBS,
                pool.map(
                    lambda name: getattr(jobs, name)(spark, folder).collect(), JOBS
                ),
            )
        )


@pytest.fixture(scope="module")
def column(spark, tmp_path_factory):
    """Provide a function that returns one column of a job's output on the edge-case tables, keyed by ``doc_id``."""
    results = run_all_jobs(
        spark, write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))
    )
    assert all(
        len(rows) == len(TEXTS)
        for job, rows in results.items()
        if job != "packed_pieces"
    )
    return lambda job, column_name: {
        row.doc_id: row[column_name] for row in results[job]
    }


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert run_all_jobs(
        spark, write_edge_case_tables(spark, tmp_path, empty=True)
    ) == dict.fromkeys(JOBS, [])


def test_detects_duplicate_spans_at_end_of_long_text(column):
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}
    words_by_id = {
        doc_id: brute_force.split_words(text) for doc_id, text in TEXTS.items()
    }
    for job, sequences, window_size in (
        ("repeated_bytes", bytes_by_id, 100),
        ("repeated_words", words_by_id, 20),
    ):
        expected = {
            doc_id: sum(mask)
            for doc_id, mask in brute_force.mark_duplicates(
                sequences, window_size
            ).items()
        }
        assert column(job, "n_removed") == expected and expected[LONG]


def test_clusters_exact_duplicates_and_blank_texts(column):
    assert column("near_duplicates", "component_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 3,
        6: 6,
        7: 7,
        LONG: LONG,
        9: 9,
    }


def test_every_document_is_encoded_once(column, token_ids):
    expected = {doc_id: len(token_ids(text)) + 1 for doc_id, text in TEXTS.items()}
    assert (
        column("packed_pieces", "doc_tokens")
        == column("stored_tokens", "n_tokens")
        == expected
    )


def test_detects_secret_and_contamination_at_end_of_long_text(column):
    assert column("secret_spans", "n_assign") == {
        doc_id: doc_id in (7, LONG) for doc_id in TEXTS
    }
    assert column("benchmark_contamination", "contaminated") == {
        doc_id: doc_id == LONG for doc_id in TEXTS
    }


def test_blank_texts_are_rejected_and_have_undetermined_language(column):
    assert column("quality_verdicts", "kept") == {
        doc_id: doc_id not in (3, 4, 5, 9) for doc_id in TEXTS
    }
    assert column("predicted_languages", "lang_pred") == {
        doc_id: "und" if doc_id in (3, 4, 5) else "xx" for doc_id in TEXTS
    }
