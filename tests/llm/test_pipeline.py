from collections import defaultdict

import corpus_pipeline
from airledger.llm.corpus import read_table
from airledger.llm.frames import stored
from airledger.llm.tokens import unpack_token_ids
from tests.llm import brute_force
from tests.llm.odd_tables import (
    CLASHING_COLUMNS,
    LONG,
    SECRET,
    TEXTS,
    write_edge_case_tables,
)
from tests.llm.samples import index_by_id, read_sample_rows, read_sample_texts


def test_stages_handle_edge_cases_and_preserve_columns(spark, tmp_path):
    folder = write_edge_case_tables(spark, tmp_path)
    docs = read_table(spark, folder, "documents")
    *cleaned, packed_df = (
        stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in cleaned)
    filtered, deduplicated, decontaminated, redacted = cleaned = [
        index_by_id(df) for df in cleaned
    ]
    assert TEXTS.keys() - filtered.keys() == {3, 4, 5, 9}
    assert TEXTS.keys() - deduplicated.keys() == {2, 4, 5}
    assert TEXTS.keys() - decontaminated.keys() == {LONG}
    expected_texts = {
        doc_id: text and text.replace(SECRET, "[REDACTED]")
        for doc_id, text in TEXTS.items()
    }
    assert {doc_id: row.text for doc_id, row in redacted.items()} == expected_texts
    assert all(
        row[name] == "mine"
        for rows in cleaned
        for row in rows.values()
        for name in CLASHING_COLUMNS
    )
    assert {chunk.doc_id for chunk in packed_df.collect()} == TEXTS.keys()


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_edge_case_tables(spark, tmp_path, empty=True)
        ).collect()
        == []
    )


def test_pipeline_applies_every_stage_to_sample(
    spark, sample_dir, token_ids, monkeypatch
):
    stage_outputs = []

    def store_and_capture(df, name):
        stage_outputs.append(stored(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    chunks = sorted(corpus_pipeline.run(spark, sample_dir).collect())
    filtered, deduplicated, decontaminated, redacted = (
        dict(docs.select("doc_id", "text").collect()) for docs in stage_outputs[:4]
    )

    texts = read_sample_texts(sample_dir)
    labels = read_sample_rows(sample_dir, "labels")
    eval_labels = [
        row for row in labels if not brute_force.text_counts(texts[row["doc_id"]])[-1]
    ]
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in eval_labels
    ) > 0.98 * len(eval_labels)
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in filtered.items()
    }
    assert (
        deduplicated.keys()
        == set(brute_force.find_components(fingerprints, 2).values())
        < filtered.keys()
    )
    items = [row["text"] for row in read_sample_rows(sample_dir, "benchmark")]
    assert not any(item in text for text in decontaminated.values() for item in items)
    assert 0.95 * len(deduplicated) < len(decontaminated) < len(deduplicated)
    assert all(
        (redacted[doc_id] != text) == bool(brute_force.sure_secrets(text))
        for doc_id, text in decontaminated.items()
    )
    assert not any(map(brute_force.sure_secrets, redacted.values()))

    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids, 2).tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 0] for doc_id, text in redacted.items()
    }
