"""Select the highest-scoring branches of reply trees.

Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths are resolved by
pointer jumping, so a tree of depth n takes about log n self-joins. These joins carry only ids and running
sums, and a full path is never materialized in a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import sanitize_text
from airledger.llm.frames import has_duplicate_keys, with_row_index
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import deduplicate_by_key
from airledger.sources.scratch import checkpoint_and_release_shuffles

_MESSAGE_KEYS = ["conv_id", "message_id"]
_ROWS_PER_TASK = 50_000


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages, each replying to the previous row.

    Null turns sort last. Rows with the same turn are all kept, including duplicates, and ordered by role and text.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    rows = with_row_index(
        rows, ["conv_id", F.asc_nulls_last("turn"), "role", "text"], "message_id"
    )
    return rows.drop("turn").withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def select_best_branches(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's highest-scoring root-to-leaf paths.

    Returns ``conv_id``, ``branch`` (1-based rank), ``branch_score``, ``turn`` (0-based), ``role`` and ``text``. A
    path's score is the mean of its messages' scores. Ties go to the longer path, then to the smaller leaf id.

    A message is a root if its parent is null or not in the conversation. Null and NaN scores are excluded from the
    mean, and unscored paths rank last. Null roles and texts become empty strings. Messages with a null id, and those
    in or descended from a cycle, are dropped. Duplicate ids are deduplicated by keeping the highest score. Other
    columns are not read, and empty input returns no rows.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    value_cols = (
        score,
        "parent_id",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    messages = messages.select(*_MESSAGE_KEYS, *value_cols).dropna(subset=_MESSAGE_KEYS)
    if has_duplicate_keys(messages, _MESSAGE_KEYS):
        messages = checkpoint_and_release_shuffles(
            deduplicate_by_key(messages, _MESSAGE_KEYS)
        )

    paths, jump_tables = _aggregate_root_paths(messages)
    parents = messages.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = paths.join(
        messages.select(*_MESSAGE_KEYS).join(parents, _MESSAGE_KEYS, "left_anti"),
        _MESSAGE_KEYS,
    )
    leaves = leaves.withColumn("branch_score", F.try_divide("total", "scored"))
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc_nulls_last("branch_score"), F.desc("length"), "message_id"
    )
    top_leaves = leaves.withColumn("branch", F.row_number().over(rank_window)).filter(
        F.col("branch") <= max_branches
    )
    turns = _expand_paths(
        top_leaves.select(
            *_MESSAGE_KEYS,
            "branch",
            "branch_score",
            (F.col("length") - 1).alias("turn"),
        ),
        jump_tables,
    )
    return skew_aware_join(
        turns, messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS, "inner"
    ).drop("message_id")


def _aggregate_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return aggregates over each message's path to its root and, for each k, a jump table of ancestors 2 ** k levels up.

    Each row represents a path segment from a message toward its root; ``above`` is the next ancestor past that segment.
    """
    segments = messages.select(
        *_MESSAGE_KEYS,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("long").alias("length"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    )
    sum_cols = ("length", "total", "scored")
    resolved = []
    jump_tables = []
    pending_count = segments.count()
    while True:
        ancestors = union_by_name([segments, *resolved]).select(
            "conv_id",
            F.col("message_id").alias("above"),
            F.struct("above", *sum_cols).alias("upper"),
        )
        # Coalesce because all later iterations read this result, and iterations for deep trees have few rows. Keep
        # at least two partitions, since Spark would run any join against a single partition in one task.
        joined = checkpoint_and_release_shuffles(
            skew_aware_join(segments, ancestors, ["conv_id", "above"])
        ).coalesce(pending_count // _ROWS_PER_TASK + 2)
        resolved.append(joined.filter(F.col("upper").isNull()).drop("upper"))
        pending = joined.filter(F.col("upper").isNotNull())
        prev_pending_count = pending_count
        pending_count = pending.count()
        # Every iteration resolves at least one path, so no progress means that only cycles remain.
        if pending_count in (0, prev_pending_count):
            return union_by_name(resolved), jump_tables
        jump_tables.append(pending.select(*_MESSAGE_KEYS, "above"))
        merged_sums = (
            (F.col(name) + F.col(f"upper.{name}")).alias(name) for name in sum_cols
        )
        segments = pending.select(*_MESSAGE_KEYS, "upper.above", *merged_sums)


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return all messages on the paths to ``leaves``. Each join adds the midpoints between the messages found so far."""
    turns = leaves
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("message_id"), (F.col("turn") - 2**level).alias("turn")
        )
        self_and_ancestor = F.array_compact(
            F.array(
                F.struct("message_id", "turn"),
                F.when(F.col("turn") >= 2**level, ancestor),
            )
        )
        turns = skew_aware_join(turns, jump_table, _MESSAGE_KEYS).select(
            "conv_id", "branch", "branch_score", F.inline(self_and_ancestor)
        )
    return turns
