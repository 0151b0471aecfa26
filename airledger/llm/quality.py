"""Text quality filtering with two fixed rules and a learned decision list. All text processing runs in the JVM."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import (
    WHITE_SPACE,
    deduplicate_documents,
    sanitize_text,
    select_texts,
    split_words,
)
from airledger.llm.decision_list import Rule, first_match, learn_rules
from airledger.llm.frames import let

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
DIVERSITY_SEGMENT_WORDS = 100
SYMBOLS = "#*$%&|<>"

# Features available to learned rules, as (numerator, denominator) count columns.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "upper_case_share": ("n_upper_case", "n_letters"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, counts over the full text, the ``RATIOS`` and ``base_failed`` (true if a fixed rule rejects it).

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` words covered by 8-grams that occur more than once. ``n_distinct_words`` is summed over
    100-word segments. A ratio with a zero denominator is 0.
    """
    return _compute_statistics(select_texts(docs), "doc_id")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but are marked 0 in ``labels`` (``doc_id``, ``quality``).

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash. Null labels are ignored,
    and duplicate labels resolve to the minimum. Returns no rules unless both classes are present.
    """
    corpus = select_texts(docs)
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("junk")).dropna()
    )
    candidates = doc_labels.join(corpus, "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sample = corpus.join(
        F.broadcast(candidates.orderBy("draw").limit(max_examples)), "doc_id"
    )
    rows = sorted(
        _compute_statistics(sample, "draw", "junk")
        .filter("NOT base_failed")
        .select("draw", "junk", *RATIOS)
        .collect()
    )
    features = {name: np.array([row[name] for row in rows], float) for name in RATIOS}
    return learn_rules(features, np.array([row["junk"] for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return :func:`text_statistics` plus ``rejected_by`` (the first matching rule) and ``kept`` (true if none match).

    The fixed rules run first. They reject texts with fewer than 20 words or over 30% of words in repeated 8-grams.

    Null and empty texts have no words and are rejected, long texts are not truncated, and duplicate texts are
    evaluated independently. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the
    maximum text, other columns are not read, and empty input returns no rows.
    """
    return _judged(text_statistics(docs), rules)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all their columns, without shuffling the text."""
    rows = deduplicate_documents(docs).select(
        F.struct("*").alias("row"), sanitize_text("text").alias("text")
    )
    return (
        _judged(_compute_statistics(rows, "row"), rules).filter("kept").select("row.*")
    )


def _judged(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    fixed_rule_reason = F.when(F.col("n_words") < MIN_WORDS, "too short").when(
        F.col("base_failed"), "repetitive"
    )
    evaluated = statistics.withColumn(
        "rejected_by", F.coalesce(fixed_rule_reason, first_match(rules))
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def _compute_statistics(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    # A generator ensures the counts are computed once; with plain columns, a filter would duplicate the expressions.
    counts = df.select(
        *passthrough_cols, F.inline(F.transform(F.array("text"), _text_counts))
    )
    word_count = F.col("n_words")
    ratios = {
        name: F.coalesce(F.try_divide(numer, denom), F.lit(0.0))
        for name, (numer, denom) in RATIOS.items()
    }
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    return counts.withColumns({**ratios, "base_failed": base_failed})


def _text_counts(text: Column) -> Column:
    def build_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        residual_text = parsed["unusual"]
        word_chars = F.length(F.array_join(words, ""))

        def count_chars(char_class: str) -> Column:
            return F.length(residual_text) - F.length(
                F.regexp_replace(residual_text, f"[{char_class}]+", "")
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _has_duplicate_window_hashes(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_distinct_words": _distinct_words_per_segment(words),
            "n_letters": word_chars - count_chars(rf"^\p{{L}}\p{{M}}{WHITE_SPACE}"),
            "n_upper_case": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    # Strip a-z and spaces up front: they make up most of a text and are in none of the counted character classes.
    residual_text = F.regexp_replace(text, "[a-z ]+", "")
    return let(
        F.struct(
            split_words(text).alias("words"),
            lines.alias("lines"),
            residual_text.alias("unusual"),
        ),
        build_counts,
    )


def _distinct_words_per_segment(words: Column) -> Column:
    """Sum the distinct word counts per segment. A whole-text ratio falls with length, so books would look like spam."""

    def add_segment_count(acc: Column, offset: Column) -> Column:
        return acc + F.size(
            F.array_distinct(F.slice(words, offset + 1, DIVERSITY_SEGMENT_WORDS))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(words), F.lit(DIVERSITY_SEGMENT_WORDS)),
        F.lit(0),
        add_segment_count,
    )


def _has_duplicate_window_hashes(words: Column) -> Column:
    """Check for duplicate word window hashes. Most texts have none, so their window strings are never built."""

    def extend_hashes(step: int, hashes: Column) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, step + 1, F.size(hashes)),
            lambda left, right: F.xxhash64(left, right),
        )

    hashes, width = words, 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = let(hashes, partial(extend_hashes, step)), width + step
    return (F.size(words) > REPEAT_WINDOW) & (
        F.size(F.array_distinct(hashes)) < F.size(words)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Each is counted only up to the start of the next, so overlaps count once.
    """

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["text"].isin(
                F.get(sorted_windows, index - 1)["text"],
                F.get(sorted_windows, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)), build_window
    )
    return let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
