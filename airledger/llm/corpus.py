"""Document loading, deduplication and text normalization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.values import quoted
from airledger.llm.frames import has_duplicate_keys
from airledger.sources.folders import escape_glob

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split()``.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{escape_glob(str(folder))}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Rows sharing an id are versions of one document, and the one with the
    lexicographically greatest text is kept. Texts are only shuffled if duplicate ids exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not has_duplicate_keys(docs, ["doc_id"]):
        return docs
    row = F.struct(*map(quoted, docs.columns))
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(row, F.struct("text", F.to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate documents, keeping only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name clashes."""
    deduplicated = deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), "text", *extra_cols)
    )
    return deduplicated.withColumn("text", sanitize_text("text"))


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on whitespace without normalizing the words."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim and collapse whitespace to single spaces. Replacing only irregular spacing is cheaper than splitting."""
    return F.trim(
        F.regexp_replace(text, rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))", " ")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``excluded``, preserving the input columns."""
    return (
        deduplicate_documents(docs)
        .join(excluded.select("doc_id"), "doc_id", "left_anti")
        .select(*map(quoted, docs.columns))
    )
