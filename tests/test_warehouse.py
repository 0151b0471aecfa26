from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airledger.quality.checks import DataCheckError, require_unique_key
from airledger.sources.folders import Folder
from airledger.sources.scratch import get_checkpoint_dir, stage
from airledger.sources.warehouse import Warehouse
from tests.builders import Stopped
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    def make_df(*records):
        structs = [
            F.struct(F.lit(year).cast("int").alias("year"), F.lit(name).alias("name"))
            for year, name in records
        ]
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))

    return make_df


def test_replace_publishes_new_rows_and_preserves_existing_reader_snapshots(
    warehouse, rows
):
    snapshot_df = warehouse.replace("t", rows((1, "a")))
    warehouse.replace("t", rows((2, "b")))
    assert_same_rows(warehouse.read("t"), [(2, "b")])
    assert_same_rows(snapshot_df, [(1, "a")])


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.append, Warehouse.replace_partitions]
)
def test_interrupted_write_leaves_table_unchanged(warehouse, rows, stop_before, write):
    warehouse.replace("t", rows((1, "a")), "year")
    stop_before("t")
    with pytest.raises(Stopped):
        write(warehouse, "t", rows((1, "b")), "year")
    assert_same_rows(warehouse.read("t"), [(1, "a")])


@pytest.mark.parametrize("second", [(1, "b"), (None, "b")])
def test_failed_data_check_prevents_publish(warehouse, rows, second):
    with pytest.raises(DataCheckError):
        warehouse.replace("t", rows((1, "a"), second), check=require_unique_key("year"))
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_append_matches_columns_by_name_and_rejects_schema_or_partitioning_mismatch(
    warehouse, rows
):
    warehouse.append("t", rows((1, "a")))
    assert_same_rows(
        warehouse.append("t", rows((2, "b")).select("name", "year")),
        [(1, "a"), (2, "b")],
    )
    with pytest.raises(ValueError):
        warehouse.append("t", rows((3, "c")).drop("name"))
    with pytest.raises(ValueError):
        warehouse.append("t", rows((3, "c")), "year")


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] {1}"))
    before_df = warehouse.replace("t", rows((1, "a"), (2, "b"), (None, "c")), "year")
    after_df = warehouse.replace_partitions("t", rows((2, "new")), "year")
    assert_same_rows(after_df, [(1, "a"), (2, "new"), (None, "c")])
    assert set(before_df.inputFiles()) - set(after_df.inputFiles()) == {
        f for f in before_df.inputFiles() if "/year=2/" in f
    }


def test_read_prunes_unrequested_partitions(warehouse, rows):
    warehouse.append("t", rows((1, "a=b/c"), (2, "plain")), "name")
    warehouse.append("t", rows((3, "a=b/c"), (4, None)), "name")
    pruned_df = warehouse.read("t", {"a=b/c", None})
    assert_same_rows(pruned_df, [(1, "a=b/c"), (3, "a=b/c"), (4, None)])
    assert not any("name=plain" in file for file in pruned_df.inputFiles())
    assert warehouse.read("t", set()).dtypes == pruned_df.dtypes


def test_stage_cleans_up_only_its_own_files_on_failure(spark, rows):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    entries_before = checkpoint_dir.entries()
    with pytest.raises(Stopped), stage(rows((1, "a")), "year") as staged_df:
        assert staged_df.count() == 1 and checkpoint_dir.entries() != entries_before
        raise Stopped
    assert checkpoint_dir.entries() == entries_before


def test_empty_partitioned_table_preserves_schema(warehouse, rows):
    warehouse.replace("t", rows((1, "a")).limit(0), "year")
    assert warehouse.read("t").dtypes == [("year", "int"), ("name", "string")]
    assert warehouse.read("t").isEmpty()


def test_writes_are_idempotent_per_run_across_compaction(warehouse, rows):
    for run_id in range(9):
        for _ in range(2):
            warehouse.for_run(str(run_id)).append("t", rows((1, str(run_id))), "year")
    assert len(warehouse.compact("t").inputFiles()) == 1
    replayed_df = warehouse.for_run("8").append("t", rows((1, "8")), "year")
    assert_same_rows(replayed_df, [(1, str(run_id)) for run_id in range(9)])


def test_write_from_many_tasks_creates_one_file_per_partition(spark, warehouse):
    df = spark.range(0, 3200, numPartitions=32).withColumn("year", F.col("id") % 10)
    assert len(warehouse.replace("t", df, "year").inputFiles()) == 10
    assert len(warehouse.append("t", df, "year").inputFiles()) == 20


def test_append_manifest_does_not_relist_all_previous_directories(
    warehouse, rows, tmp_path
):
    for i in range(15):
        table_df = warehouse.append("t", rows((i, "a")))
    assert table_df.count() == warehouse.read("t").count() == 15
    assert (
        sum(
            file.read_text().count("write-")
            for file in tmp_path.glob("warehouse/t/_published/*.json")
        )
        == 32
    )


def test_direct_parquet_read_fails_instead_of_mixing_partition_versions(
    spark, warehouse, rows
):
    warehouse.replace("t", rows((1, "old"), (2, "kept")), "year")
    warehouse.replace_partitions("t", rows((1, "new")), "year")
    with pytest.raises(PySparkException, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(warehouse.folder / "t")


def test_concurrent_write_conflict_fails_the_later_commit(warehouse, rows):
    with pytest.raises(FileExistsError):
        warehouse.replace(
            "t",
            rows((1, "slow")),
            check=lambda _: warehouse.replace("t", rows((1, "fast"))),
        )
    assert_same_rows(warehouse.read("t"), [(1, "fast")])


def test_default_warehouse_is_under_checkpoint_dir(spark):
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in Warehouse(spark).folder.location
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
