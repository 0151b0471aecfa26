import numpy as np

from airledger.llm import jobs, quality
from airledger.llm.corpus import read_table
from airledger.llm.decision_list import Condition, first_match, learn_rules
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_overlapping_texts,
    make_random_text,
    read_sample_texts,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force(spark):
    repeated_phrase = make_random_text(1, 9)
    texts = make_overlapping_texts(7, 60) | {
        1001: "a\n\n \na\na \n \na\r\n#*$%&|<>😀",
        1002: "w " * 8,
        1003: "w " * 9,
        1004: make_random_text(2, 19),
        1005: make_random_text(2, 20),
        1006: f"{repeated_phrase} {make_random_text(3, 42)} {repeated_phrase}",
        1007: f"{repeated_phrase} {make_random_text(3, 41)} {repeated_phrase}",
    }
    actual = index_by_id(
        quality.text_statistics(make_documents_df(spark, texts)).select(*COUNT_COLUMNS)
    )
    assert actual == {
        doc_id: (doc_id, *brute_force.text_counts(text))
        for doc_id, text in texts.items()
    }
    assert [actual[doc_id].base_failed for doc_id in range(1004, 1008)] == [
        True,
        False,
        False,
        True,
    ]


def test_distinct_word_share_is_stable_across_text_lengths(spark):
    actual = index_by_id(
        quality.text_statistics(
            make_documents_df(
                spark, {1: make_random_text(1, 500), 2: make_random_text(2, 50_000)}
            )
        )
    )
    assert abs(actual[1].distinct_word_share - actual[2].distinct_word_share) < 0.05


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(7)
    features = {name: rng.random(6000) for name in "abcd"}
    labels = (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.95)
    rules = learn_rules(features, labels ^ (rng.random(6000) < 0.03))
    actual = {
        frozenset(
            (name, above, round(20 * threshold) / 20) for name, above, threshold in rule
        )
        for rule in rules
    }
    assert actual == {
        frozenset({("a", True, 0.6), ("b", False, 0.3)}),
        frozenset({("c", True, 0.95)}),
    }


def test_learns_no_rules_from_constant_or_empty_features():
    constant_features = {"a": np.ones(30)}
    assert (
        learn_rules(constant_features, np.arange(30) % 2 == 0)
        == learn_rules(constant_features, np.ones(30, bool))
        == []
    )
    assert learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 1.5), Condition("id", False, 2)),
        (Condition("id", True, 0.5),),
    ]
    matched_rules = [
        row[0] for row in spark.range(4).select(first_match(rules)).collect()
    ]
    assert matched_rules == [None, "id > 0.5", "id > 1.5 AND id <= 2", "id > 0.5"]


def test_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    rules = quality.learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = (
        quality.evaluate_quality(docs, rules)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    predictions = held_out_df.select("quality", "kept").collect()
    assert np.mean([prediction for label, prediction in predictions if label]) > 0.98
    assert np.mean([prediction for label, prediction in predictions if not label]) < 0.1

    plan = get_physical_plan(quality.filter_by_quality(docs, rules), "formatted")
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert plan.count("array_remove(") == 1, "each text is split into words once"


def test_sample_quality_report_matches_brute_force(spark, sample_dir):
    actual = index_by_id(jobs.quality_verdicts(spark, sample_dir))
    expected = {
        doc_id: brute_force.text_counts(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected
    assert {(row.base_failed, row.kept) for row in actual.values()} == {
        (True, False),
        (False, False),
        (False, True),
    }
