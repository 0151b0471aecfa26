"""DataFrame and column helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.sources.folders import escape_glob
from airledger.sources.scratch import checkpoint, new_scratch_path


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key occurs more than once. Reads only the key columns."""
    return not df.groupBy(*keys).count().filter("count > 1").isEmpty()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch folder, so readers benefit from column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row index in the given order. Partitions stay balanced even if leading columns are skewed."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition.
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.min(name).alias("least")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_sizes.select(
        "_range", (preceding_count - F.col("least")).alias("_shift")
    )
    indexed = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        name, F.col(name) + F.col("_shift")
    )
    return indexed.drop("_range", "_shift")
