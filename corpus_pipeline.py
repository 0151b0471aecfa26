"""Pipeline that cleans raw documents and packs them into training sequences.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the
previous stage's output. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` keeping the
maximum text value, processes long texts without truncation, and returns empty output for empty input. All stages
except the last preserve every input column, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import decontamination, packing, quality, secrets, simhash
from airledger.llm.corpus import read_table
from airledger.llm.frames import stored
from airledger.llm.tokens import Vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using fixed quality rules and rules learned from ``labels``. Drops null and empty texts."""
    return quality.filter_by_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents. Null and empty texts are unchanged."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into 1,024-token sequences, one row per chunk. Null and empty texts yield only the EOS token."""
    return packing.pack_documents(docs, Vocabulary(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
