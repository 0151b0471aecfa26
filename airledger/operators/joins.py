"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators import limits
from airledger.sources.scratch import checkpoint

_ROW_OVERHEAD_BYTES = 64


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left_df`` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. A side just grouped by the join key does not qualify. Adding a dummy
    join key forces a dedicated shuffle; a side that turns out to be small is still broadcast.
    Hot keys in ``right_df`` are split only for inner joins; for other join types, pass one row per key.

    The columns of ``left_df`` keep their order, followed by those of ``right_df``.
    """
    # Always 0, but written so that the optimizer cannot constant-fold it.
    dummy_key = F.hash(keys[0]).bitwiseAND(0)
    joined_df = left_df.withColumn("_key", dummy_key).join(
        right_df.withColumn("_key", dummy_key), [*keys, "_key"], how
    )
    return joined_df.select(
        *dict.fromkeys([*left_df.columns, *joined_df.columns])
    ).drop("_key")


def size_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a checkpointed ``right_df`` with :func:`skew_aware_join`, broadcasting it if its measured size allows.

    AQE makes the same decision only after shuffling ``left_df``. Measuring first avoids that shuffle.
    """
    size_bytes = right_df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    can_broadcast = (size_bytes or 0) <= limits.get_broadcast_threshold(
        right_df.sparkSession
    )
    return skew_aware_join(
        left_df,
        F.broadcast(right_df) if can_broadcast else right_df.hint("merge"),
        keys,
        how,
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows, avoiding a window that would put the whole group in one task."""
    df = checkpoint(df)
    aggregates_df = df.groupBy(*group_cols).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return skew_aware_join(df, aggregates_df, group_cols)
