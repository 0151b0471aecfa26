"""Helpers for creating, conforming and combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.values import quoted

T = TypeVar("T")


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. Missing columns, failed casts and NaN become null."""
    existing_cols = set(df.columns)

    def build_cast_expr(name: str, data_type: str) -> str:
        value = f"try_cast({quoted(name) if name in existing_cols else 'NULL'} AS {data_type})"
        return f"{f'nanvl({value}, NULL)' if data_type == 'double' else value} AS {quoted(name)}"

    return df.selectExpr(
        *(build_cast_expr(name, data_type) for name, data_type in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def create_string_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small collection of strings."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias(column)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def split_by_condition(
    shuffled_df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows where ``condition`` is true and the rows where it is false, reusing one shuffle.

    Plain filters would be pushed down below the shuffle, causing a separate scan for each side.
    """
    # Always true, but written so that the optimizer cannot push it down.
    always_true = F.spark_partition_id() >= 0
    return shuffled_df.filter(condition == always_true), shuffled_df.filter(
        condition != always_true
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 20
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
