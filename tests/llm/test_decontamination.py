import random

from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import jobs
from airledger.llm.decontamination import score_contamination, find_leaks, tokens_of
from airledger.llm.tiling import find_greedy_tiles
from airledger.operators.limits import BROADCAST_BYTES
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_random_text,
    read_sample_rows,
    read_sample_texts,
)

TOKENS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiles_match_brute_force(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == brute_force.tiles(
        pattern, text, min_match
    )


def test_flags_reordered_and_reformatted_items_but_not_short_overlaps(spark):
    a, b, c, d = (make_random_text(seed, 6) for seed in range(4))
    texts = {
        1: f"x {a} {b} {c} {d} y",
        2: f"{d} x {c} y {b} z {a}",
        3: f"{a.title()}!\n{b.replace(' ', ', ')} ({c}) {d}",
        4: f"{a} x {c}",
        5: f"{a} x {make_random_text(2, 5)}",
        6: f"{a} x {a} x {a}",
        7: "前言天地玄黄宇宙洪荒后记",
        8: None,
        9: "too short",
    }
    item_text = f"{a} {b} {c} {d}"
    items = [
        (5, item_text),
        (4, item_text),
        (None, "天地玄黄，宇宙洪荒。"),
        (6, None),
        (7, "too short"),
    ]
    actual = index_by_id(
        score_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    expected_leaks = {
        1: (4, 1.0),
        2: (4, 1.0),
        3: (4, 1.0),
        4: (4, 0.5),
        7: (None, 1.0),
    }
    assert actual == {
        doc_id: (
            doc_id,
            doc_id in expected_leaks,
            *expected_leaks.get(doc_id, (None, None)),
        )
        for doc_id in texts
    }


def test_finds_all_leaks_with_boilerplate_and_broadcast_disabled(spark, configure):
    configure({BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(8)
    boilerplate = "which of the following is true"

    def make_text(max_words: int) -> str:
        return f"{boilerplate} {make_random_text(rng.randrange(10**6), rng.randint(0, max_words), list('abcd'))}"

    items = dict(enumerate(sorted({make_text(14) for _ in range(30)})))
    texts = {key: make_text(30) for key in range(40)}
    expected = {}
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            tiles = brute_force.tiles(tokens_of(item), tokens_of(text), 3)
            if sum(length for _, _, length in tiles) >= 0.75 * len(tokens_of(item)):
                expected[doc_id, item_id] = tiles
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, list(items.items())),
        3,
        0.75,
    ).collect()
    assert {(leak.doc_id, leak.item_id): leak.tiles for leak in leaks} == expected
    assert 0 < len(leaks) == len(expected) < len(items) * len(texts)


def test_finds_all_items_when_document_contains_entire_benchmark(spark):
    items = [(item_id, make_random_text(item_id, 25)) for item_id in range(2500)]
    docs = make_documents_df(spark, {1: "\n".join(text for _, text in items)})
    leaks = find_leaks(docs, make_benchmark_df(spark, items)).collect()
    assert sorted(leaks) == [
        (1, item_id, 1.0, [(0, 25 * item_id, 25)]) for item_id, _ in items
    ]


def test_finds_sample_leaks_with_few_false_positives(spark, sample_dir):
    items = [row["text"] for row in read_sample_rows(sample_dir, "benchmark")]
    verbatim_ids = {
        doc_id
        for doc_id, text in read_sample_texts(sample_dir).items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
