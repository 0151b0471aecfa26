"""Repartitioning based on measured row counts.

Adaptive query execution (AQE) sizes tasks by compressed bytes, which is a poor estimate of memory use.
These operators first count the rows in each table partition, such as a year, then split the ordered partitions
into contiguous, equally sized tasks. Each task covers few table partitions, so writes produce few files.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators import limits

TASK_COLUMN = "_task"

# Hash buckets per table partition. Partitions are split only at bucket boundaries.
_NUM_BUCKETS = 1 << 14

# Takes a DataFrame and the extra columns that it must include in every grouping key.
Reduction = Callable[[DataFrame, list[str]], DataFrame]


def repartition_by_weight(
    df: DataFrame, bucket_cols: Sequence[str], partition_by: str, weight: Column
) -> DataFrame:
    """Repartition rows that will each expand into ``weight`` rows, splitting large partitions by ``bucket_cols``."""
    partition_hash = _partition_hash(partition_by)
    sizes = df.groupBy(partition_hash).agg(F.zeroifnull(F.sum(weight))).collect()
    return _assign_tasks(
        df, partition_hash, _hash_bucket(bucket_cols), dict(sorted(sizes))
    ).drop(TASK_COLUMN)


def repartition_and_reduce(
    df: DataFrame,
    bucket_cols: Sequence[str],
    partition_by: str | None,
    reduce: Reduction,
    reduce_skewed: Reduction | None = None,
) -> DataFrame:
    """Reduce groups of rows with a single shuffle that also clusters them for a partitioned write.

    All rows in a group must share their ``bucket_cols`` and partition values. Rows that share these values are
    co-located, so they compress far better than when shuffled by the full key.

    Buckets too large for one task, such as those with a hot key, bypass task assignment. Spark shuffles them for
    ``reduce_skewed`` (``reduce`` by default), where partial aggregation can shrink them before the shuffle.
    """
    partition_hash = _partition_hash(partition_by)
    bucket = _hash_bucket(bucket_cols)
    size = F.col("count")
    bucket_id = F.xxhash64(partition_hash, bucket)
    fits_in_task = size <= _target_rows_per_task(df)
    bucket_counts_df = df.groupBy(
        partition_hash.alias("part"), bucket_id.alias("slot")
    ).count()
    stats_df = bucket_counts_df.groupBy("part").agg(
        F.zeroifnull(F.sum(F.when(fits_in_task, size))).alias("size"),
        F.collect_list(F.when(~fits_in_task, F.col("slot"))).alias("crowded"),
    )
    stats = sorted(stats_df.collect())
    sizes = {row.part: row.size for row in stats}
    skewed_ids = [skewed_id for row in stats for skewed_id in row.crowded]

    partition_cols = [partition_by] if partition_by else []
    reduced_df = reduce(
        _assign_tasks(
            df.filter(~bucket_id.isin(skewed_ids)), partition_hash, bucket, sizes
        ),
        [*partition_cols, TASK_COLUMN],
    ).drop(TASK_COLUMN)
    if not skewed_ids:
        return reduced_df
    reduced_skewed_df = (reduce_skewed or reduce)(
        df.filter(bucket_id.isin(skewed_ids)), partition_cols
    )
    return reduced_df.unionByName(reduced_skewed_df.hint("rebalance", *partition_cols))


def _assign_tasks(
    df: DataFrame, partition_hash: Column, bucket: Column, sizes: Mapping[int, int]
) -> DataFrame:
    total_rows = max(sum(sizes.values()), 1)
    num_tasks = max(
        ceil(total_rows / _target_rows_per_task(df)),
        min(len(sizes), df.sparkSession.sparkContext.defaultParallelism),
    )
    index = (
        F.array_position(_bigint_array_literal(sizes), partition_hash).cast("int") - 1
    )
    offset = F.get(_bigint_array_literal(accumulate(sizes.values(), initial=0)), index)
    size = F.get(_bigint_array_literal(sizes.values()), index)
    task_id = F.zeroifnull(
        (offset + size * bucket / _NUM_BUCKETS) * (num_tasks / total_rows)
    ).cast("int")
    return df.withColumn(TASK_COLUMN, task_id).repartitionById(num_tasks, TASK_COLUMN)


def _target_rows_per_task(df: DataFrame) -> int:
    """Return half the per-task row limit, leaving headroom for uneven buckets."""
    return ceil(limits.rows_per_task(df.sparkSession) / 2)


def _partition_hash(partition_by: str | None) -> Column:
    """Hash a partition value of any type, including null, to a numeric ID."""
    return F.xxhash64(partition_by or F.lit(0))


def _hash_bucket(bucket_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*bucket_cols), F.lit(_NUM_BUCKETS))


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
