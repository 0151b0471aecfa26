"""Key-based deduplication, appends and upserts for DataFrames and warehouse tables.

The table operators require a partition column that is determined by the key. They read or rewrite only
the partitions affected by a delivery, so their cost does not grow with the table's history.
Rows that share the first key column, such as a facility's reports, are shuffled and stored together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.values import all_not_null
from airledger.operators import limits
from airledger.operators.dealing import repartition_and_reduce
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.sources.warehouse import Warehouse

# Memory footprint of one 64-bit hash in a broadcast hash table.
_BYTES_PER_HASH = 64


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order`` values per key, optionally adding the key's row count as ``count_col``.

    Nulls sort lowest. The remaining columns break ties, so the result is independent of row order.
    Partial aggregation reduces a duplicated key to one row per task before the shuffle.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_winner"), F.count("*").alias("_count")
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return deduplicated_df.select(
        *columns, *([F.col("_count").alias(count_col)] if count_col else [])
    )


def deduplicate_by_key_clustered(
    df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    order: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Apply :func:`deduplicate_by_key`, clustering the result so a partitioned write needs no further shuffle."""
    return repartition_and_reduce(
        df,
        keys[:1],
        partition_by,
        lambda input_df, extra_keys: deduplicate_by_key(
            input_df, [*keys, *extra_keys], order, count_col
        ),
    )


def read_affected_partitions(
    warehouse: Warehouse,
    table: str,
    delivery: DataFrame,
    partition_by: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Read the table partitions present in a delivery. Only partition values and counts are collected.

    With ``keys``, rows that match no delivered key may also be filtered out. This happens only when the
    delivery is small enough to broadcast one hash per row, so the filter never shuffles the table.
    """
    row_counts = dict(
        delivery.groupBy(partition_by)
        .count()
        .select(F.col(partition_by).cast("string"), "count")
        .collect()
    )
    existing_df = warehouse.read(table, row_counts.keys())
    if keys and sum(
        row_counts.values()
    ) * _BYTES_PER_HASH <= limits.get_broadcast_threshold(warehouse.spark):
        key_hashes_df = F.broadcast(delivery.select(F.xxhash64(*keys).alias("_hash")))
        return existing_df.join(
            key_hashes_df, F.xxhash64(*keys) == F.col("_hash"), "left_semi"
        )
    return existing_df


def append_new_keys(
    warehouse: Warehouse,
    table: str,
    delivery: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Append one row for each delivered key not already in the table. The operation is idempotent.

    Keys are compared first. Full rows are shuffled only once, and only for partitions with new keys.
    """
    if warehouse.has(table):
        existing_df = read_affected_partitions(
            warehouse, table, delivery, partition_by, keys
        )
        existing_keys_df = existing_df.select(
            *keys, partition_by, F.lit(True).alias("_stored")
        )
        combined_df = union_by_name(
            [delivery.withColumn("_stored", F.lit(False)), existing_keys_df]
        )
        combined_df = combined_df.filter(
            _partition_has_new_keys(combined_df, keys, partition_by)
        )
        # An existing row takes precedence over all incoming rows with the same key.
        deduplicated_df = deduplicate_by_key_clustered(
            combined_df, keys, partition_by, ["_stored", *order]
        )
        new_df = deduplicated_df.filter(~F.col("_stored")).drop("_stored")
    else:
        new_df = deduplicate_by_key_clustered(delivery, keys, partition_by, order)
    return warehouse.append(table, new_df, partition_by, clustered=True)


def upsert(
    warehouse: Warehouse,
    table: str,
    delivery: DataFrame,
    keys: Sequence[str],
    partition_by: str,
) -> DataFrame:
    """Upsert a delivery that has one row per key, replacing any existing rows with the same key."""
    if not warehouse.has(table):
        return warehouse.replace_partitions(table, delivery, partition_by)
    is_incoming = F.col("_delivered")

    def merge_with_window(df: DataFrame, extra_keys: list[str]) -> DataFrame:
        is_replaced = (
            ~is_incoming
            & all_not_null(*keys)
            & F.max(is_incoming).over(Window.partitionBy(*keys, *extra_keys))
        )
        return (
            df.withColumn("_replaced", is_replaced)
            .filter(~F.col("_replaced"))
            .drop("_replaced")
        )

    def merge_with_anti_join(df: DataFrame, _: list[str]) -> DataFrame:
        incoming_df = df.filter(is_incoming)
        return incoming_df.unionByName(
            skew_aware_join(
                df.filter(~is_incoming),
                incoming_df.select(*keys).hint("merge"),
                keys,
                "left_anti",
            )
        )

    existing_df = read_affected_partitions(warehouse, table, delivery, partition_by)
    combined_df = delivery.withColumn("_delivered", F.lit(True)).unionByName(
        existing_df.withColumn("_delivered", F.lit(False))
    )
    merged_df = repartition_and_reduce(
        combined_df, keys[:1], partition_by, merge_with_window, merge_with_anti_join
    ).drop("_delivered")
    return warehouse.replace_partitions(table, merged_df, partition_by, clustered=True)


def _partition_has_new_keys(
    df: DataFrame, keys: Sequence[str], partition_by: str
) -> Column:
    """Build a predicate matching partitions that contain at least one key with no ``_stored`` row."""

    def find_new_keys(input_df: DataFrame, extra_keys: list[str]) -> DataFrame:
        return (
            input_df.groupBy(*keys, *extra_keys)
            .agg(F.max("_stored").alias("_stored"))
            .filter(~F.col("_stored"))
        )

    partition = F.col(partition_by).cast("string")
    new_keys_df = repartition_and_reduce(
        df.select(*keys, partition_by, "_stored"), keys[:1], partition_by, find_new_keys
    )
    values = {value for (value,) in new_keys_df.select(partition).distinct().collect()}
    return partition.isin(sorted(values - {None})) | (
        partition.isNull() & F.lit(None in values)
    )
