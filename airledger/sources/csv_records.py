"""Split CSV files of any size into numbered records.

Quoted fields may contain newlines, so a line boundary is not necessarily a record boundary.
Spark's ``multiLine`` option handles this by reading each file in a single task. That is fine for
small files; this module reads large ones in blocks and reassembles their records.
"""

import logging

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.cells import ends_inside_quotes, split_records
from airledger.operators.frames import union_by_name
from airledger.operators.joins import size_aware_join
from airledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"

# Parser state at a line boundary: outside or inside a quoted field.
_OUTSIDE, _INSIDE = _STATES = (0, 1)


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Split files into numbered records. Each input row holds a file's ``path`` and its full text in ``value``."""
    records = split_records(F.ltrim("value", F.lit(_BYTE_ORDER_MARK)))
    return files.select("path", F.posexplode(records)).select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        _strip_carriage_return(F.col("col")),
    )


def assemble_records_from_blocks(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble numbered records from a text scan with ``path``, ``block`` offset and line ``value`` columns.

    Records are numbered independently within each block, for both possible initial parser states. A pass
    over one summary row per block then resolves each block's actual initial state and record offset.

    An unclosed quote can turn the rest of a file into one record. Multiline records are therefore sized
    first, and any that exceed ``max_record_bytes`` get a null ``line`` instead of being assembled.
    """
    lines = checkpoint(_number_within_blocks(lines))
    lines = size_aware_join(
        lines, checkpoint(_resolve_block_starts(lines)), ["path", "block"], "inner"
    )
    lines = lines.select(
        "path",
        (F.col("records_before") + F.get("records", "start")).alias("line_no"),
        F.struct("block", "position", "value").alias("piece"),
        (
            (F.get("before", "start") == _OUTSIDE)
            & (F.get("after", "start") == _OUTSIDE)
        ).alias("whole"),
    )
    single_line_records = lines.filter(
        F.col("whole") & ~_is_blank(F.col("piece.value"))
    )
    record_key = ["path", "line_no"]
    fragments = lines.filter(~F.col("whole"))
    record_sizes = fragments.groupBy(*record_key).agg(
        F.sum(F.octet_length("piece.value") + 1).alias("size")
    )
    oversized_records = checkpoint(
        record_sizes.filter(F.col("size") > max_record_bytes).drop("size")
    )
    if example := oversized_records.first():
        log.warning(
            "Some records are too long to read, such as record %d of %s",
            example.line_no,
            example.path,
        )
    record_text = F.array_join(F.sort_array(F.collect_list("piece"))["value"], "\n")
    multiline_records = (
        size_aware_join(fragments, oversized_records, record_key, "left_anti")
        .groupBy(*record_key)
        .agg(_strip_carriage_return(record_text))
    )
    return union_by_name(
        [
            single_line_records.select(
                *record_key, _strip_carriage_return(F.col("piece.value"))
            ),
            multiline_records,
            oversized_records,
        ]
    )


def _number_within_blocks(lines: DataFrame) -> DataFrame:
    """Add the parser state ``before`` and ``after`` each line, and a running count of ``records`` started in its block.

    Each column is an array indexed by the block's initial state.
    """
    line = F.col("value")
    transition = F.array(
        ends_inside_quotes(line), ends_inside_quotes(F.concat(F.lit('"'), line))
    )
    # A single task reads each block sequentially, so the IDs preserve line order even on task retries.
    lines = lines.select(
        "path",
        "block",
        "value",
        F.monotonically_increasing_id().alias("position"),
        transition.cast("array<int>").alias("effect"),
    )
    block_window = Window.partitionBy("path", "block").orderBy("position")
    record_start_flags = [
        (F.col("before")[initial_state] == _OUTSIDE) & ~_is_blank(line)
        for initial_state in _STATES
    ]
    return _with_state_before(lines, block_window).withColumns(
        {
            "after": F.array(
                *(
                    F.get("effect", F.col("before")[initial_state])
                    for initial_state in _STATES
                )
            ),
            "records": F.array(
                *(
                    F.count_if(is_record_start).over(block_window)
                    for is_record_start in record_start_flags
                )
            ),
        }
    )


def _resolve_block_starts(lines: DataFrame) -> DataFrame:
    """Resolve each block's initial parser state and the number of preceding records in its file."""
    blocks = lines.groupBy("path", "block").agg(
        F.array(
            *(
                F.max_by(F.col("after")[initial_state], "position")
                for initial_state in _STATES
            )
        ).alias("effect"),
        F.array(
            *(F.max(F.col("records")[initial_state]) for initial_state in _STATES)
        ).alias("records"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    blocks = _with_state_before(blocks, file_window).withColumn(
        "start", F.col("before")[_OUTSIDE]
    )
    record_count = F.get("records", "start")
    return blocks.select(
        "path",
        "block",
        "start",
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
    )


def _with_state_before(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``before``: the parser state before each row, for both possible initial states.

    A row's ``effect`` maps its input state to its output state, so each transition preserves, flips or
    resets the state. The current state is therefore the last reset value (or the initial state, if there
    was no reset), with all subsequent flips applied.
    """
    from_outside = F.col("effect")[_OUTSIDE]
    from_inside = F.col("effect")[_INSIDE]
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(preceding_window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")),
        ignorenulls=True,
    ).over(preceding_window)
    states_before = [
        (F.coalesce(last_reset, F.lit(initial_state)) + F.col("flips")) % 2
        for initial_state in _STATES
    ]
    return transitions.withColumn(
        "before", F.array(*states_before).cast("array<int>")
    ).drop("flips")


def _is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def _strip_carriage_return(record: Column) -> Column:
    return F.rtrim(record, F.lit("\r")).alias("line")
