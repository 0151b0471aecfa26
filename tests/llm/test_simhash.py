import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm import jobs, simhash
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    index_by_id,
    make_overlapping_texts,
    read_sample_texts,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def is_viable(chain: simhash.Chain, diff_mask: int) -> bool:
    return all(
        (diff_mask & mask).bit_count() <= budget
        for mask, budget in [(chain.exact, 0), *chain.budgets]
    )


@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 7))
def test_fingerprints_within_max_distance_have_viable_chain(bits, max_distance):
    diff_mask = sum(1 << bit for bit in bits)
    assert any(
        is_viable(chain, diff_mask)
        for chain in simhash.chains(-1, max(max_distance, len(bits)))
    )


def test_chains_prune_pairs_that_share_a_key():
    diff_mask = 0b11 << 30 | 0b11 << 60
    chains = simhash.chains(-1, 2)
    assert any(not chain.exact & diff_mask for chain in chains)
    assert not any(is_viable(chain, diff_mask) for chain in chains)


def test_fingerprints_match_brute_force(spark):
    texts = make_overlapping_texts(3, 20) | {
        1001: "One",
        1002: "oNE  two",
        1003: "É a b",
        1004: "é a b",
        1005: "a b c d",
    }
    actual = dict(
        simhash.compute_fingerprints(make_documents_df(spark, texts)).collect()
    )
    assert actual == {
        doc_id: signed(brute_force.fingerprint(text)) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(2, 512), (2, 20), (0, 1), (3, 512)]
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(bucket_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < 600:
        flipped_bits = rng.sample(
            rng.choice([range(64), range(50, 64)]), rng.randint(0, 4)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = dict(zip(rng.sample(range(5000), 600), map(signed, fingerprints)))
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    actual = (
        simhash.link_fingerprints(fingerprints_df, max_distance, bucket_size)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == sorted(
        brute_force.find_components(fingerprints, max_distance).items()
    )


def test_sample_report_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert index_by_id(jobs.near_duplicates(spark, sample_dir)) == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force.find_components(fingerprints, 2).items()
    }
