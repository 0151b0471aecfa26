import re
import zlib
from collections import Counter

import pytest

from airledger.llm import jobs
from airledger.llm.language_id import identify_languages, learn_profiles, decode_ngram
from tests.comparison import get_physical_plan
from tests.llm.samples import make_documents_df, index_by_id, read_sample_rows

TRAINING_ROWS = [
    (1, "The weather is fine and the others are there with their things.", "en"),
    (2, "Nothing was thought of this.", "en"),
    (3, "Das Wetter ist schön und die anderen sind schon draußen.", "de"),
    (4, "Погода хорошая, и остальные уже на улице.", "ru"),
    (5, None, "fr"),
    (6, "zzz zzz zzz", None),
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_profiles_and_scores_match_brute_force(spark):
    profiles_df = learn_profiles(
        spark.createDataFrame(TRAINING_ROWS, "doc_id long, text string, lang string"),
        size=60,
    )
    assert "Partial" in get_physical_plan(
        profiles_df
    ), "each task passes on only its own best n-grams"
    text_by_lang = {
        lang: " ".join(row[1] for row in TRAINING_ROWS if row[2] == lang)
        for lang in ("de", "en", "ru")
    }
    expected_profiles = {
        lang: build_ngram_profile(text, 60) for lang, text in text_by_lang.items()
    }
    assert sorted(
        (lang, rank, decode_ngram(code)) for lang, rank, code in profiles_df.collect()
    ) == [
        (lang, rank, ngram)
        for lang, ngrams in expected_profiles.items()
        for rank, ngram in enumerate(ngrams)
    ]

    texts = {1: "THE other thing", 2: "Schön, die sind da!", 3: "хорошо", 4: "漢字"}
    texts |= {5: None, 6: "", 7: "12 ² _ 😀 \u0301"}
    predictions = index_by_id(
        identify_languages(make_documents_df(spark, texts), profiles_df, size=25)
    )
    assert [predictions[doc_id].lang_pred for doc_id in texts] == [
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    for doc_id in (1, 2, 3, 4):
        doc_profile, lang_profile = (
            build_ngram_profile(texts[doc_id], 25),
            expected_profiles[predictions[doc_id].lang_pred],
        )
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 60
            for rank, ngram in enumerate(doc_profile)
        )
        assert predictions[doc_id].score == pytest.approx(
            1 - distance / (60 * len(doc_profile))
        )
    assert identify_languages(
        make_documents_df(spark, {1: "text"}), profiles_df.limit(0)
    ).collect() == [(1, "und", 0)]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = index_by_id(jobs.predicted_languages(spark, sample_dir))
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert predictions.keys() == labels.keys() and held_out_ids == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids
    ) > 0.98 * len(held_out_ids)
    assert all(0 <= row.score <= 1 for row in predictions.values())
