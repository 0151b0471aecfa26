"""Jobs that run each operator on a folder of tables and report counts and checksums for comparison across runs."""

import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    chat,
    decontamination,
    language_id,
    packing,
    quality,
    secrets,
    simhash,
)
from airledger.llm.corpus import read_table, normalize_whitespace
from airledger.llm.reply_trees import turns_to_messages
from airledger.llm.substring_dedup import remove_repeated_words
from airledger.llm.suffix_dedup import remove_repeated_bytes
from airledger.llm.tasks import map_partitions, map_rows
from airledger.llm.token_store import write_token_store
from airledger.llm.tokens import Vocabulary, unpack_token_ids
from airledger.sources.scratch import new_scratch_path


def repeated_bytes(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Report the number of duplicate bytes removed from each document and a checksum of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_table(spark, folder, "documents"), length)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str, length: int = 20) -> DataFrame:
    """Report the number of words in each document's duplicate passages and a checksum of the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, folder, "documents"), length)
    removed_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    remaining_text = normalize_whitespace("text")
    return deduplicated.select(
        "doc_id",
        "n_words",
        removed_count.alias("n_removed"),
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Report each document's SimHash fingerprint, in hex, and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    vocabulary = Vocabulary(spark, tokenizer)
    chunks = packing.pack_documents(
        read_table(spark, folder, "documents"), vocabulary, window, end_id
    )
    return _with_checksum(chunks, vocabulary.id_bytes)


def stored_tokens(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, by default in the shared scratch folder, and read each back by key."""
    docs = read_table(spark, folder, "documents")
    location = store or new_scratch_path(spark, "tokens")
    token_store = write_token_store(
        docs, Vocabulary(spark, tokenizer), location, end_id
    )
    return _with_checksum(token_store.fetch(docs), token_store.id_bytes)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's findings as ``kind:start:end``, with counts and a checksum of the high-confidence ones."""
    high_confidence_kinds = [
        detector.kind for detector in secrets.DETECTORS if not detector.weak
    ]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return secrets.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_findings(filter_findings(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and filter result, using rules learned from the folder's labels."""
    docs = read_table(spark, folder, "documents")
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains an item from the folder's benchmark, and which item matches best."""
    return decontamination.score_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = language_id.identify_languages(
        docs, language_id.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, parse them back, and report counts and checksums."""
    parts = (
        chat.format_conversations(turns_to_messages(turns))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    text, newline = F.col("text"), F.lit("\n")
    turn_texts = F.transform(
        chat.parse_turns(text),
        lambda turn: F.concat(turn["role"], newline, turn["text"], newline),
    )
    loss_text = F.array_join(chat.extract_loss_texts(text, F.col("loss_spans")), "")
    return map_partitions(
        parts.select(
            "conv_id",
            turn_texts.alias("turns"),
            loss_text.alias("learned"),
            F.length(text),
        ),
        _digest_conversations,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Hash each conversation's parts sequentially, since partial SHA-256 digests cannot be merged."""
    for conv_id, group in groupby(parts, itemgetter(0)):
        turns_hash = sha256()
        loss_hash = sha256()
        turn_count = 0
        loss_chars = 0
        formatted_chars = 0
        for _, turns, loss_text, length in group:
            turns_hash.update("".join(turns).encode())
            loss_hash.update(loss_text.encode())
            turn_count = turn_count + len(turns)
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + length
        yield conv_id, turn_count, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _with_checksum(rows: DataFrame, id_bytes: int) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the token ids as little-endian unsigned 32-bit integers."""
    without_ids = rows.drop("ids")
    schema = f"ids_crc32 long, {without_ids.schema.toDDL()}"
    checksummed = map_rows(
        rows.select("ids", *without_ids.columns), partial(_checksum, id_bytes), schema
    )
    return checksummed.select(
        *("ids_crc32" if name == "ids" else name for name in rows.columns)
    )


def _checksum(id_bytes: int, ids: bytes, *others: int) -> Iterator[tuple]:
    yield zlib.crc32(unpack_token_ids(ids, id_bytes).astype("<u4")), *others
