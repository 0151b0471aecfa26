"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import select_texts
from airledger.llm.tasks import batch_by_text_length, map_partitions, map_rows

UNDETERMINED = "und"
MAX_PROFILE_ROWS = 2_000_000

# An n-gram is encoded by packing its code points into one integer, with the last in the lowest bits.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_BATCH_CHARACTERS = 1 << 20


def learn_profiles(docs: DataFrame, size: int = 1000) -> DataFrame:
    """Return ``lang``, ``rank`` (0-based) and ``ngram`` (encoded) for each language's ``size`` most frequent n-grams.

    N-grams are counted over the full text of every document with a non-null ``lang``. Ties go to the smaller code.
    """
    labelled = (
        select_texts(docs, "lang")
        .filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), "text")
    )
    counts = map_partitions(
        labelled,
        _count_by_language,
        "lang string, ngram array<long>, count array<long>",
    )
    totals = (
        counts.select("lang", F.inline(F.arrays_zip("ngram", "count")))
        .groupBy("lang", "ngram")
        .sum("count")
    )
    # Spark also applies the row_number limit before the shuffle, which avoids a full sort of each language.
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("sum(count)"), "ngram")
    )
    top_ngrams = totals.withColumn("place", row_number).filter(F.col("place") <= size)
    return top_ngrams.select("lang", (F.col("place") - 1).alias("rank"), "ngram")


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = 400
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, based on each document's ``size`` most frequent n-grams.

    An n-gram's cost is the difference between its document and profile ranks, or the maximum cost if it is
    missing from the profile. The score ranges from 1 (zero cost) to 0 (maximum cost).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is empty. Long
    texts are not truncated, and ties go to the language that sorts first. Rows with a null id are dropped,
    duplicate ids are deduplicated by keeping the maximum text, other columns are not read, and empty input
    returns no rows.
    """
    rows = sorted(profiles.select("ngram", "lang", "rank").take(MAX_PROFILE_ROWS + 1))
    if len(rows) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles have over {MAX_PROFILE_ROWS} rows; is lang really a language?"
        )
    model = docs.sparkSession.sparkContext.broadcast(_Profiles(rows, size))
    return map_rows(
        select_texts(docs),
        partial(_predict_language, model),
        "doc_id long, lang_pred string, score double",
    )


def decode_ngram(code: int) -> str:
    """Decode a packed n-gram into a string. A space marks a word boundary."""
    return (
        decode_ngram(code >> _CODE_POINT_BITS) + chr(code % (1 << _CODE_POINT_BITS))
        if code
        else ""
    )


class _Profiles:
    """An index of all language profiles, sorted by n-gram."""

    def __init__(self, rows: list[tuple], size: int):
        self._ngrams = np.array([ngram for ngram, _, _ in rows], np.int64)
        self._names, self._languages = np.unique(
            [lang for _, lang, _ in rows], return_inverse=True
        )
        self._ranks = np.array([rank for _, _, rank in rows], np.int64)
        self._size, self._greatest_cost = size, max(
            size, self._ranks.max(initial=0) + 1
        )

    def nearest(self, text: str) -> tuple[str, float]:
        if not len(self._names) or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        doc_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        match_starts = self._ngrams.searchsorted(doc_ngrams)
        match_counts = self._ngrams.searchsorted(doc_ngrams, "right") - match_starts
        doc_ranks = np.arange(len(doc_ngrams)).repeat(match_counts)
        match_indices = (
            np.arange(len(doc_ranks))
            + (match_starts + match_counts - match_counts.cumsum())[doc_ranks]
        )
        similarities = self._greatest_cost - np.abs(
            self._ranks[match_indices] - doc_ranks
        )
        scores = np.bincount(
            self._languages[match_indices], similarities, len(self._names)
        )
        return str(self._names[scores.argmax()]), scores.max() / (
            self._greatest_cost * len(doc_ngrams)
        )


def _predict_language(model: Broadcast, doc_id: int, text: str) -> Iterator[tuple]:
    yield doc_id, *model.value.nearest(text)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
        for character in characters
    )
    return np.fromiter(map(ord, folded), np.int32)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram codes and their counts, padding each word with a space on both sides."""
    code_points = _case_folding_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    in_word = code_points != _SPACE
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    codes_by_length = (
        code_points[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    )
    ngrams, counts = zip(
        *(np.unique(codes, return_counts=True) for codes in codes_by_length)
    )
    return np.concatenate(ngrams), np.concatenate(counts)


def _count_by_language(docs: Iterator[tuple]) -> Iterator[tuple]:
    for batch in batch_by_text_length(docs, _BATCH_CHARACTERS):
        texts_by_lang = defaultdict(list)
        for lang, text in batch:
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            yield lang, *_count_ngrams(" ".join(texts))
