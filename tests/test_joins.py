from functools import reduce
from random import Random

import pytest
from pyspark.sql import functions as F

from airledger.operators.joins import skew_aware_join, size_aware_join
from airledger.operators.limits import BROADCAST_BYTES, ROWS_PER_TASK
from airledger.operators.products import compute_join_sizes, fan_out_join
from airledger.plans.staging import with_plant_owners
from airledger.sources.scratch import checkpoint
from airledger.sources.tables import RawTables
from tests.comparison import assert_same_rows, get_physical_plan

# These settings make Spark plan small inputs as if they were large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def test_skew_aware_join_splits_hot_key_unlike_plain_join(spark, configure):
    configure(LARGE_TABLE_CONF)
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    counts_df = skewed_df.groupBy("key").count()
    plain_df, skew_aware_df = (
        df.agg(F.sum("count"), F.sum("id"))
        for df in (
            skewed_df.join(counts_df, "key", "left"),
            skew_aware_join(skewed_df, counts_df, ["key"]),
        )
    )
    assert plain_df.collect() == skew_aware_df.collect()
    assert "skew=true" in get_physical_plan(skew_aware_df)
    assert "skew=true" not in get_physical_plan(plain_df)


def test_skew_aware_join_preserves_column_order_and_never_matches_null_keys(spark):
    df = spark.sql("VALUES ('a', 1), ('b', NULL), ('c', 3) AS t(name, key)")
    lookup_df = spark.sql("VALUES ('one', 1L), ('none', NULL) AS t(label, key)")
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"]),
        [("a", 1, "one"), ("b", None, None), ("c", 3, None)],
    )
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"], "left_anti"), [("b", None), ("c", 3)]
    )


@pytest.mark.parametrize(
    "limit, join", [(100_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_size_aware_join_broadcasts_only_below_threshold(spark, configure, limit, join):
    configure({BROADCAST_BYTES: limit})
    assert join in get_physical_plan(
        size_aware_join(spark.range(1_000), checkpoint(spark.range(100)), ["id"])
    )


def test_size_aware_join_splits_hot_key_above_broadcast_threshold(spark, configure):
    configure(LARGE_TABLE_CONF | {BROADCAST_BYTES: 0})
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = size_aware_join(
        skewed_df, checkpoint(spark.range(90_000).toDF("key")), ["key"], "inner"
    )
    max_sum_df = (
        joined_df.groupBy("key").agg(F.sum("id").alias("ids")).agg(F.max("ids"))
    )
    assert max_sum_df.collect() == [(sum(range(0, 90_000, 3)),)]
    assert "skew=true" in get_physical_plan(max_sum_df)


@pytest.mark.parametrize("rows_per_task", [5, 40, 1_000_000])
def test_fan_out_join_matches_plain_left_joins(spark, configure, rows_per_task):
    configure({ROWS_PER_TASK: rows_per_task})
    rng = Random(0)

    def create_df(value_column, keys):
        return spark.createDataFrame(
            [(key, rng.randrange(3)) for key in keys], f"key int, {value_column} int"
        )

    input_dfs = [
        create_df("a", [1] * 6 + [None] * 9 + [2, 3, 3, 5]),
        create_df("b", [1] * 7 + [None] * 9 + [2] * 30 + [4] * 20),
        create_df("c", [1] * 3 + [3] * 8 + [4] * 20),
    ]
    expected_df = reduce(lambda left, right: left.join(right, "key", "left"), input_dfs)
    assert_same_rows(fan_out_join(input_dfs[0], input_dfs[1:], ["key"]), expected_df)


def test_fan_out_join_distributes_hot_key_across_partitions(spark, configure):
    configure(LARGE_TABLE_CONF | {ROWS_PER_TASK: 2_000})
    left_df, *right_dfs = (
        spark.range(60).select(F.lit(1).alias("key"), F.lit(0).alias(name))
        for name in "abc"
    )
    joined_df = fan_out_join(
        checkpoint(left_df), list(map(checkpoint, right_dfs)), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60**3
    assert max(partition_sizes) < 60**3 / 8


def test_unmatched_hot_key_does_not_fan_out(spark, configure):
    configure({ROWS_PER_TASK: 1_000})
    left_df = spark.range(1).toDF("key")
    right_df = spark.range(200_000).select(F.expr("least(id, 1) AS key"))
    sizes_df = compute_join_sizes(
        [left_df, right_df, right_df, right_df], ["key"]
    ).select("key", "joined_rows")
    assert_same_rows(sizes_df, [(0, 1.0), (1, 0.0)])
    assert fan_out_join(left_df, [right_df] * 3, ["key"]).count() == 1


def test_ownership_join_splits_skewed_plant_across_tasks(spark, configure):
    configure(
        LARGE_TABLE_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    )
    base_df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "sector", F.lit("power")
    )
    tables = {
        "sector_sources": base_df.selectExpr("sector", "nullif(id, 1) AS source_id"),
        "sector_ownership": base_df.selectExpr(
            "sector",
            "if(id % 3 = 0, 0, id) AS source_id",
            "md5(string(id)) AS parent_name",
        ),
    }
    raw = RawTables(tables.get)
    plants_df = raw["sector_sources"].select("source_id").distinct()
    owners_df = tables["sector_ownership"].distinct()
    baseline_df, result_df = (
        joined_df.agg(F.count("parent_name"), F.count_if(F.isnull("parent_name")))
        for joined_df in (
            skew_aware_join(plants_df, owners_df, ["source_id"]),
            with_plant_owners(plants_df, raw, "parent_name"),
        )
    )
    assert baseline_df.collect() == result_df.collect() == [(29_999, 10_000)]
    assert "skew=true" in get_physical_plan(result_df)
    assert "skew=true" not in get_physical_plan(baseline_df)
