import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import jobs, perfect_hash, tokens
from airledger.llm.hashing import mix64
from airledger.llm.token_store import TokenStore, write_token_store
from airledger.llm.tokens import Vocabulary, unpack_token_ids
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_overlapping_texts,
    make_random_text,
    read_sample_texts,
)

SPACES = [
    " ",
    " ",
    "  ",
    "\n",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2028",
    "\u3000",
]
EDGE_CASE_PIECES = st.sampled_from(
    [*SPACES, "a", "the", "'s", "'", "12", ".", ",", "é", "漢", "😀", "<|endoftext|>"]
)


def encode_texts(
    vocabulary: Vocabulary, texts: list[str], end_id: int
) -> list[list[int]]:
    return [
        unpack_token_ids(ids, 2).tolist()
        for (ids,) in vocabulary.encode(zip(texts), end_id)
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(EDGE_CASE_PIECES, max_size=20).map("".join), max_size=8))
def test_piecewise_encoding_preserves_token_ids(vocabulary, token_ids, texts):
    assert encode_texts(vocabulary, texts, 7) == [
        [*token_ids(text), 7] for text in texts
    ]


def test_cache_eviction_preserves_token_ids(vocabulary, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 600)
    for text in (make_random_text(seed, 40) for seed in range(5)):
        assert encode_texts(vocabulary, [text], 0) == [[*token_ids(text), 0]]


def test_other_tokenizer_type_encodes_unsplit_texts(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "It's  A Test.\nÉté 12"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Vocabulary(spark, path), [text], 1) == [[*expected, 1]]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 100, 30_000])
def test_hash_is_minimal_and_perfect(count):
    keys = mix64(np.arange(count, dtype=np.uint64))
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.assign_slots(
        keys, pilots[perfect_hash.assign_buckets(keys, count)], count
    )
    assert sorted(slots) == list(range(count))
    assert (
        perfect_hash.find_pilots(keys[::-1]) == pilots
    ).all(), "a rerun of a task must write the same file"


def test_store_round_trips_documents_and_ignores_unknown_keys(
    spark, vocabulary, token_ids, tmp_path
):
    texts = make_overlapping_texts(9, 60) | {-(2**63): "least", 2**63 - 1: "greatest"}
    store_dir = tmp_path / "my store"
    expected = {doc_id: [*token_ids(text), 2] for doc_id, text in sorted(texts.items())}
    write_token_store(
        make_documents_df(spark, texts),
        vocabulary,
        str(store_dir),
        end_id=2,
        keys_per_part=2,
    )

    stored_ids = unpack_token_ids(
        b"".join(
            shard.read_bytes() for shard in sorted(store_dir.glob("tokens-*.bin"))
        ),
        2,
    ).tolist()
    assert stored_ids == [token for ids in expected.values() for token in ids]
    store = TokenStore(str(store_dir))
    assert len(store) == len(texts)
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(
        store.get(doc_id) is None for doc_id in range(-100, 700) if doc_id not in texts
    )

    keys_df = spark.createDataFrame(
        [(key,) for key in (*texts, *range(-100, 700), None)], "doc_id long"
    )
    rows_by_id = index_by_id(store.fetch(keys_df))
    assert {
        doc_id: unpack_token_ids(row.ids, 2).tolist()
        for doc_id, row in rows_by_id.items()
    } == expected
    assert all(
        stored_ids[row.start : row.start + row.n_tokens] == expected[doc_id]
        for doc_id, row in rows_by_id.items()
    )


def test_write_rejects_non_empty_directory_and_read_rejects_incomplete_store(
    spark, vocabulary, tmp_path
):
    (tmp_path / "tokens-0000000.bin").write_bytes(b"ab")
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, {1: "a"}), vocabulary, str(tmp_path), end_id=2
        )
    with pytest.raises(FileNotFoundError):
        TokenStore(str(tmp_path))


def test_sample_report_matches_tokenizer(spark, sample_dir, token_ids):
    rows_by_id = index_by_id(jobs.stored_tokens(spark, sample_dir))
    offset = 0
    for doc_id, text in sorted(read_sample_texts(sample_dir).items()):
        ids = np.array([*token_ids(text), 2], "<u4")
        assert rows_by_id.pop(doc_id) == (doc_id, offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
    assert not rows_by_id
