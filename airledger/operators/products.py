"""Multi-way many-to-many joins, which produce a Cartesian product per key.

Chained joins process each key in one task. Adaptive query execution (AQE) looks only at input sizes,
so it misses keys whose few rows fan out into very many. This module computes the output size first.
For oversized keys, each input is salted into slices, and every combination of slices (a cell) is
joined independently (Afrati and Ullman, "Optimizing Joins in a Map-Reduce Environment", 2010).
All inputs share a single shuffle, and the fan-out happens only after it.
"""

from collections.abc import Sequence
from math import ceil, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.values import all_not_null, quoted
from airledger.operators import limits
from airledger.operators.frames import union_by_name
from airledger.operators.joins import size_aware_join
from airledger.sources.scratch import checkpoint

# Cells are hash-partitioned, so each task needs several to keep the load balanced.
_CELLS_PER_TASK = 8
_MAX_CELLS_PER_KEY = 1_000_000


def compute_join_sizes(inputs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compute per-key row counts for left-joining the remaining inputs to the first.

    ``counts`` holds the key's row count in each input, and ``joined_rows`` its output row count.
    """
    return _count_rows_per_key(_union_tagged_inputs(inputs, keys), keys, len(inputs))


def fan_out_join(
    left_df: DataFrame, right_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return every combination of each row's matches, equivalent to left-joining ``right_dfs`` in sequence."""
    inputs = [
        left_df,
        *(right_df.filter(all_not_null(*keys)) for right_df in right_dfs),
    ]
    # Only a random salt can separate exact duplicates. Checkpoint it so it stays stable across task retries.
    tagged_df = checkpoint(
        _union_tagged_inputs(inputs, keys).withColumn("_chance", F.rand(0))
    )
    sizes_df = _count_rows_per_key(tagged_df, keys, len(inputs)).withColumn(
        "load", F.greatest("joined_rows", F.array_max("counts"))
    )
    total_load, max_load = sizes_df.agg(
        F.zeroifnull(F.sum("load")), F.zeroifnull(F.max("load"))
    ).first()

    rows_per_task = limits.rows_per_task(left_df.sparkSession)
    num_tasks = max(
        left_df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_load / rows_per_task),
    )
    rows_per_cell = ceil(rows_per_task / _CELLS_PER_TASK)
    payload_cols = [_payload_column_name(index) for index in range(len(inputs))]

    def group_by_cell(df: DataFrame, *cell_keys: str) -> DataFrame:
        """Return one row per cell with a payload array per input. Cell sizing bounds the array lengths."""
        return (
            df.repartition(num_tasks, *cell_keys)
            .groupBy(*cell_keys)
            .agg(*(F.collect_list(c).alias(c) for c in payload_cols))
        )

    if max_load <= rows_per_cell:
        cells_df = group_by_cell(tagged_df, *keys)
    else:
        salted_df = _salt_and_replicate(
            tagged_df,
            _plan_salting(
                sizes_df.filter(F.col("load") > rows_per_cell), keys, rows_per_cell
            ),
            keys,
        )
        # A slice left empty by random salting must not be mistaken for an input with no matches.
        is_complete = sum(F.signum(F.size(name)) for name in payload_cols) >= F.col(
            "_inputs_needed"
        )
        cells_df = group_by_cell(salted_df, *keys, "_cell", "_inputs_needed").filter(
            is_complete
        )

    for name in payload_cols:
        cells_df = cells_df.withColumn(
            name, F.explode(name) if name == payload_cols[0] else F.explode_outer(name)
        )
    return cells_df.select(*keys, *(f"{name}.*" for name in payload_cols))


def _payload_column_name(index: int) -> str:
    return f"_part_{index}"


def _union_tagged_inputs(inputs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the inputs, tagging rows with their ``_input`` index and packing non-key columns in a per-input struct."""

    def tag_input(index: int, df: DataFrame) -> DataFrame:
        payload = F.struct(*(quoted(name) for name in df.columns if name not in keys))
        return df.select(
            *keys,
            F.lit(index).alias("_input"),
            payload.alias(_payload_column_name(index)),
        )

    return union_by_name(tag_input(index, df) for index, df in enumerate(inputs))


def _array_product(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(1.0), lambda acc, x: acc * x)


def _count_rows_per_key(
    tagged_df: DataFrame, keys: Sequence[str], num_inputs: int
) -> DataFrame:
    left_count, *right_counts = counts = [
        F.count_if(F.col("_input") == index) for index in range(num_inputs)
    ]
    joined_rows = prod(
        (F.greatest(count, F.lit(1)) for count in right_counts),
        start=left_count.cast("double"),
    )
    return tagged_df.groupBy(*keys).agg(
        F.array(*counts).alias("counts"), joined_rows.alias("joined_rows")
    )


def _plan_salting(
    oversized_df: DataFrame, keys: Sequence[str], rows_per_cell: int
) -> DataFrame:
    """Compute the salt count (``_slices``), replication factor (``_copies``) and cell ID ``_stride`` per key and input.

    Larger inputs get more slices. Keys missing from the first input get no copies, so they are never shuffled.
    """
    size = F.col("joined_rows")
    exponent = F.log(F.least(size / rows_per_cell, F.lit(_MAX_CELLS_PER_KEY))) / F.log(
        size
    )
    slice_counts = F.transform(
        "counts", lambda count: F.greatest(F.round(count**exponent), F.lit(1.0))
    )
    per_input_df = oversized_df.withColumn("all", slice_counts).select(
        "*", F.posexplode("all").alias("_input", "_slices")
    )
    return per_input_df.select(
        F.struct(*keys).alias("_group"),
        "_input",
        F.col("_slices").cast("bigint"),
        (F.signum(size) * _array_product("all") / F.col("_slices"))
        .cast("bigint")
        .alias("_copies"),
        _array_product(F.slice("all", 1, F.col("_input")))
        .cast("bigint")
        .alias("_stride"),
        F.size(F.filter("counts", lambda count: count > 0)).alias("_inputs_needed"),
    )


def _salt_and_replicate(
    tagged_df: DataFrame, salt_plan_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign each row to a random slice and replicate it to every ``_cell`` that includes that slice."""
    replicated_df = (
        size_aware_join(
            tagged_df.withColumn("_group", F.struct(*keys)),
            checkpoint(salt_plan_df),
            ["_group", "_input"],
        )
        .fillna({"_slices": 1, "_copies": 1, "_stride": 1, "_inputs_needed": 0})
        .filter(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    )
    replica = F.col("_copy")
    stride = F.col("_stride")
    num_slices = F.col("_slices")
    salt = F.floor(F.col("_chance") * num_slices)
    return replicated_df.withColumn(
        "_cell",
        (F.floor(replica / stride) * num_slices + salt) * stride + replica % stride,
    )
