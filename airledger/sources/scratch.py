"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.folders import Folder, escape_glob

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` and clean up upstream shuffles, for iterative or multi-phase jobs.

    Shuffle files are released immediately so they do not accumulate on disk. Spark's size estimate is
    also dropped: each iteration's joins would multiply it until planning costs more than execution.
    """
    spark = rows.sparkSession
    checkpointed_jdf = checkpoint(rows)._jdf
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    result_jdf = spark._jsparkSession.internalCreateDataFrame(
        checkpointed_jdf.queryExecution().toRdd(), checkpointed_jdf.schema(), False
    )
    return DataFrame(result_jdf, spark)


@contextmanager
def stage(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Stage a large DataFrame as Parquet. Unlike :func:`checkpoint`, this allows column and partition pruning.

    The staged files are deleted when the context exits, so derived results must be written before then.
    """
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary("stage") as staging_dir:
        rows.write.partitionBy(partition_by).parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(escape_glob(f"{staging_dir}/rows"))
