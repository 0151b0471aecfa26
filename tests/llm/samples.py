"""Helpers for small test corpora. All texts, chat turns and credentials in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [
    a + b + c
    for a in ("ka", "lo", "mé", "tu", "ri")
    for b in ("n", "sta", "vo", "")
    for c in "aeiouß"
]


def make_random_text(
    seed: int, n_words: int, vocabulary: list[str] = VOCABULARY
) -> str:
    """Generate a text of random words. Texts generated with the same seed share a prefix."""
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def make_overlapping_texts(seed: int, count: int) -> dict[int, str | None]:
    """Generate texts with shared substrings, exact duplicates, repeating patterns, nulls and unusual whitespace."""
    rng = random.Random(seed)
    texts = [make_random_text(seed, 150)]
    while len(texts) < count:
        fragments = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            filler = make_random_text(
                rng.randrange(10**6),
                rng.randint(0, 30),
                rng.choice([VOCABULARY, ["a", "b"]]),
            )
            fragments += [source[start : start + rng.randint(20, 400)], filler]
        texts.append(rng.choice([" ", "\n", " \t\x0b", "😀", "\0"]).join(fragments))
    texts += [
        texts[3],
        texts[3],
        None,
        "",
        " \n ",
        "a" * 700,
        "ab " * 300,
        "x y z " * 90 + "\xa0\x1c" * 80,
    ]
    return dict(zip(rng.sample(range(-50, 10 * count), len(texts)), texts))


def make_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return spark.createDataFrame(
        pa.table([list(texts), list(texts.values())], schema=_DOCUMENT_SCHEMA)
    ).repartition(3)


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def read_sample_texts(folder: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_sample_rows(folder, "documents")}


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
