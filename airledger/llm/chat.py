r"""Format conversations as training text with a loss mask.

Each turn is rendered as ``<|role|>\ntext</s>\n``. Control strings in a role or text are escaped by inserting a
backslash after their first character, even if backslashes are already there. This prevents text from injecting
a turn, is fully reversible, and leaves text without control strings unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.reply_trees import select_best_branches

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# The chat template's delimiters, plus the special tokens of common chat tokenizers.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_TURN_PATTERN = rf"(?s)\Q{ROLE_START}\E(.*?)\Q{ROLE_END}\E(.*?)\Q{TURN_END}\E"
_PART_KEYS = ["conv_id", "branch", "part"]


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format each reply tree branch chosen by :func:`select_best_branches` as one conversation.

    Returns ``conv_id``, ``branch``, ``part``, ``branch_score``, ``text`` and ``loss_spans``: the ``start`` and
    exclusive ``end``, in code points, of each message from ``loss_roles``. To bound row size, conversations longer
    than ``turns_per_part`` turns are split across rows, with ``part`` numbered from 0.

    Null roles and texts are treated as empty, empty texts produce empty spans, and long texts are not truncated.
    See :func:`select_best_branches` for ties, duplicate rows, missing ids, extra columns and empty tables.
    """
    turns = select_best_branches(messages, branches).withColumns(
        {
            "part": F.floor(F.col("turn") / turns_per_part),
            "head": F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END)),
            "text": escape(F.col("text")),
        }
    )
    formatted_turn = F.concat("head", "text", F.lit(TURN_END))
    end = F.sum(F.length(formatted_turn)).over(
        Window.partitionBy(*_PART_KEYS).orderBy("turn")
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", formatted_turn.alias("written")))
    )
    return (
        turns.withColumn("end", end)
        .groupBy(*_PART_KEYS)
        .agg(
            F.max("branch_score").alias("branch_score"),
            F.array_join(sorted_turns["written"], "").alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(*loss_roles), span))
            ).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    roles, texts = (
        F.transform(F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group), unescape)
        for group in (1, 2)
    )
    return F.arrays_zip(roles.alias("role"), texts.alias("text"))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    first_char_pattern = "|".join(
        rf"\Q{control[0]}\E(?=\\*\Q{control[1:]}\E)" for control in CONTROL_STRINGS
    )
    return F.regexp_replace(text, first_char_pattern, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    lookarounds = "|".join(
        rf"(?<=\Q{control[0]}\E\\)(?=\\*\Q{control[1:]}\E)"
        for control in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\(?:{lookarounds})", "")
