"""Exact ranks, percentiles and top-N rows within groups of any size.

A window sorts each group in one task. When a group is too large for that, values are range-partitioned
into buckets of roughly equal size. Buckets are sorted independently, and their sizes determine each
bucket's row offset. Bucket boundaries only distribute the work; results do not depend on them.

Group keys must not be null.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators import limits
from airledger.operators.joins import skew_aware_join
from airledger.sources.scratch import checkpoint

_MAX_BUCKETS = 20_000
_SAMPLES_PER_BUCKET = 20


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``position``.

    Spark applies the limit in each task before the shuffle, so no task receives a large group in full.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Mapping[str, Column]
) -> DataFrame:
    """Add a rank column per entry in ``sort_keys``: 1 plus the number of rows in the group with a smaller value.

    Negate a value to rank in descending order, or use a struct to break ties. Nulls rank first.
    """
    # Each rank column holds its sort key until the rank overwrites it.
    df = checkpoint(
        df.withColumns(dict(sort_keys)).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    num_rows, num_buckets = _count_rows_and_buckets(df, group_cols)
    if num_buckets == 1:
        ranks = {
            name: F.rank().over(Window.partitionBy(*group_cols).orderBy(name))
            for name in sort_keys
        }
        return df.withColumns(ranks).drop("_row")

    ranked_df = df
    for name in sort_keys:
        bucket = _range_bucket(df, name, num_buckets / num_rows)
        offsets_df = _compute_bucket_offsets(
            df.withColumn("_band", bucket), group_cols
        ).select(*group_cols, "_band", "_before")
        # Rows equal to a boundary value all tie for first in their bucket, so salting does not affect their rank.
        salt = F.when(
            F.col("_band") % 2 == 1, F.pmod(F.xxhash64("_row"), F.lit(num_buckets))
        )
        bucket_window = Window.partitionBy(*group_cols, "_band", salt).orderBy(name)
        ranked_df = skew_aware_join(
            ranked_df.withColumn("_band", bucket), offsets_df, [*group_cols, "_band"]
        )
        ranked_df = ranked_df.withColumn(
            name, (F.col("_before") + F.rank().over(bucket_window)).cast("int")
        )
        ranked_df = ranked_df.select(*df.columns)
    return ranked_df.drop("_row")


def with_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Add exact, interpolated group percentiles, given as a mapping of output name to ``(column, fraction)``.

    Null values are ignored. Without group keys, percentiles are computed over all rows.
    """
    result_df = df = checkpoint(df)
    num_rows, num_buckets = _count_rows_and_buckets(df, group_cols)
    if num_buckets == 1:
        percentile_dfs = [
            df.groupBy(*group_cols).agg(
                *(F.percentile(*spec).alias(name) for name, spec in percentiles.items())
            )
        ]
    else:
        buckets_per_row = num_buckets / num_rows
        percentile_dfs = [
            _bucketed_percentile(df, group_cols, name, *spec, buckets_per_row)
            for name, spec in percentiles.items()
        ]
    for percentile_df in percentile_dfs:
        if group_cols:
            result_df = skew_aware_join(result_df, percentile_df, group_cols)
        else:
            values = percentile_df.first().asDict()
            result_df = result_df.withColumns(
                {name: F.lit(value).cast("double") for name, value in values.items()}
            )
    return result_df


def _bucketed_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    value_col: str,
    fraction: float,
    buckets_per_row: float,
) -> DataFrame:
    """Compute a percentile by sorting only the distinct values in the one or two buckets that contain its position."""
    df = df.select(*group_cols, F.col(value_col).alias("_value")).filter(
        F.isnotnull("_value")
    )
    bucketed_df = df.withColumn("_band", _range_bucket(df, "_value", buckets_per_row))
    position = F.col("_position")
    offset = F.col("_before")
    target_buckets_df = (
        _compute_bucket_offsets(bucketed_df, group_cols)
        .withColumn("_position", fraction * (F.col("_group_size") - 1))
        .filter(
            (offset <= F.ceil(position)) & (F.floor(position) < offset + F.col("_size"))
        )
    )
    values_df = skew_aware_join(
        bucketed_df, target_buckets_df, [*group_cols, "_band"], "inner"
    )
    values_df = values_df.groupBy(
        *group_cols, "_band", "_before", "_position", "_value"
    ).count()
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy("_value")
    values_df = values_df.withColumn(
        "_first", offset + F.sum("count").over(bucket_window) - F.col("count")
    )
    low, high = (
        F.max(F.when(F.col("_first") <= round_fn(position), F.col("_value")))
        for round_fn in (F.floor, F.ceil)
    )
    return values_df.groupBy(*group_cols).agg(
        (low + F.max(position % 1) * (high - low)).alias(output_col)
    )


def _count_rows_and_buckets(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[int, int]:
    """Return the row count and the number of buckets to use, which is 1 if every group fits in a task."""
    num_rows, max_group_size = (
        df.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_task = limits.rows_per_task(df.sparkSession)
    if not num_rows or max_group_size <= rows_per_task:
        return num_rows or 0, 1
    return num_rows, min(ceil(num_rows / rows_per_task), _MAX_BUCKETS)


def _range_bucket(df: DataFrame, value_col: str, buckets_per_row: float) -> Column:
    """Return a bucket ID that increases with the value: odd on a boundary and even between boundaries.

    Boundaries are evenly spaced values from a small sorted sample. A value frequent enough to overflow
    a bucket appears as a boundary, so it gets its own bucket.
    """
    value = F.struct(value_col)
    sample_df = df.select(value.alias("value")).sample(
        min(1.0, _SAMPLES_PER_BUCKET * buckets_per_row), seed=0
    )
    spacing = min(_SAMPLES_PER_BUCKET, ceil(1 / buckets_per_row))
    quantiles = F.array_distinct(
        F.filter(F.sort_array(F.collect_list("value")), lambda _, i: i % spacing == 0)
    )
    boundaries_json, num_boundaries = sample_df.select(
        F.to_json(quantiles), F.size(quantiles)
    ).first()
    boundaries = F.from_json(F.lit(boundaries_json), f"array<{sample_df.dtypes[0][1]}>")
    # Binary search: advance by each stride, largest first, if all skipped boundaries are less than the value.
    return F.aggregate(
        F.lit([1 << power for power in range(num_boundaries.bit_length(), -1, -1)]),
        F.lit(0),
        lambda index, stride: index
        + F.when(F.get(boundaries, index + stride - 1) < value, stride).otherwise(0),
        lambda index: 2 * index
        + F.get(boundaries, index).eqNullSafe(value).cast("int"),
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count (``_size``), row offset (``_before``) and ``_group_size`` for each group and bucket."""
    group_window = Window.partitionBy(*group_cols)
    sizes_df = bucketed_df.groupBy(*group_cols, "_band").agg(
        F.count("*").alias("_size")
    )
    return sizes_df.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_band"))
            - F.col("_size"),
            "_group_size": F.sum("_size").over(group_window),
        }
    )
