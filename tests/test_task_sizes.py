"""Tests that large inputs are partitioned into tasks of bounded size with as few shuffles as possible."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airledger.cli import JOBS
from airledger.definitions import load_definition
from airledger.operators.keyed import append_new_keys, upsert
from airledger.operators.limits import ROWS_PER_TASK
from airledger.plans import facility_store
from airledger.plans.facility_store import (
    CLEANED_TABLE,
    REPORT_KEY,
    REPORTS_TABLE,
    YEAR_COLUMN,
    with_year,
)
from airledger.quality.checks import repeated_keys
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan


def report(source_id, tonnes, year=2020):
    key = {"source_id": source_id, "gas": "co2", "start_time": datetime(year, 1, 1)}
    return key | {
        "iso3_country": "AAA",
        "sector": "power",
        "emissions_quantity": tonnes,
    }


@pytest.fixture
def sources(spark, tables):
    return lambda rows: RawTables.open(spark, tables(sector_sources=rows))[
        "sector_sources"
    ]


@pytest.fixture
def wide_shuffles(monkeypatch, configure):
    """Count shuffles of full facility rows in each table's latest write, treating a few hundred rows as a large input."""
    configure({ROWS_PER_TASK: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    original_publish = Warehouse._publish
    shuffle_counts = {}

    def count_shuffles_and_publish(warehouse, table, df, *args):
        shuffle_counts[table] = len(
            re.findall(
                r"\) Exchange\nInput [^\n]*\bsource_name#",
                get_physical_plan(df, "formatted"),
            )
        )
        return original_publish(warehouse, table, df, *args)

    monkeypatch.setattr(Warehouse, "_publish", count_shuffles_and_publish)
    return shuffle_counts


def get_max_partition_rows(df, partition_expr):
    return df.groupBy(partition_expr).count().agg(F.max("count")).first()[0]


def test_weather_grid_write_limits_cells_per_task(spark, tables, configure):
    configure({ROWS_PER_TASK: 5_000})
    axis = [float(degrees) for degrees in range(10)]
    grids = [
        (f"c{n // 12}_a", datetime(2020, n % 12 + 1, 1), axis, axis, [axis] * 10, None)
        for n in range(180)
    ]
    edge_case_grids = [grids[0], ("gb", datetime(2021, 1, 1), [], axis, None, None)]
    input_dir = tables(weather_grids=grids + edge_case_grids)
    cells_df = JOBS["load_weather_grid"](spark, input_dir)
    assert (
        assert_matches_sql(
            cells_df, load_definition("ingest.load_weather_grid"), input_dir
        )
        == 18_000
    )
    assert get_max_partition_rows(cells_df, F.input_file_name()) <= 5_000


def test_write_and_merge_each_shuffle_reports_once(sources, warehouse, wide_shuffles):
    existing_rows = [
        report(n, tonnes, year)
        for n in range(150)
        for tonnes in (1, 2)
        for year in (2019, 2020)
    ]
    facility_store.write_current_reports(sources(existing_rows), warehouse)
    assert wide_shuffles.pop(REPORTS_TABLE) == 1
    merged_df = facility_store.merge_release(
        sources([report(n, 5) for n in range(100, 200)]), warehouse
    )
    assert wide_shuffles[REPORTS_TABLE] == 1
    assert_same_rows(
        merged_df.groupBy("action", "emissions_quantity").count(),
        [("kept", 2.0, 250), ("updated", 5.0, 50), ("inserted", 5.0, 50)],
    )
    assert (
        get_max_partition_rows(warehouse.read(REPORTS_TABLE), F.input_file_name())
        <= 100
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_upsert_preserves_unmatched_duplicates_and_null_keys(
    sources, warehouse, configure, copies
):
    configure({ROWS_PER_TASK: 100})
    existing_rows = [report(1, 1), report(2, 2), report(None, 3)] * copies + [
        report(4, 4)
    ]
    warehouse.replace(REPORTS_TABLE, with_year(sources(existing_rows)), YEAR_COLUMN)
    merged_df = upsert(
        warehouse,
        REPORTS_TABLE,
        with_year(sources([report(1, 10), report(None, 30), report(4, 40)])),
        REPORT_KEY,
        YEAR_COLUMN,
    )
    expected = [(1, 10.0), (None, 30.0), (4, 40.0)] + [(2, 2.0), (None, 3.0)] * copies
    assert_same_rows(merged_df.select("source_id", "emissions_quantity"), expected)


def test_report_is_deduplicated_when_versions_exceed_task_size(
    sources, warehouse, configure
):
    configure({ROWS_PER_TASK: 100})
    df = sources(
        [report(0, tonnes) for tonnes in range(300)]
        + [report(n, 1) for n in range(200)]
    )
    stored_df = facility_store.write_current_reports(
        df, warehouse, count_as="row_count"
    )
    assert_same_rows(stored_df, facility_store.get_current_reports(df, "row_count"))


@pytest.mark.parametrize("year, years", [(None, [2019, 2020]), (2020, [2020])])
def test_cleaned_rows_are_shuffled_once_on_write(
    sources, warehouse, wide_shuffles, year, years
):
    source_ids = [None, *range(150)]
    df = sources(
        [report(n, 1, start_year) for n in source_ids for start_year in (2019, 2020)]
        * 2
    )
    stored_df = facility_store.write_year_partitions(df, warehouse, year)
    assert wide_shuffles[CLEANED_TABLE] == 1
    assert_same_rows(
        stored_df.select("source_id", YEAR_COLUMN),
        [(n, start_year) for n in source_ids for start_year in years],
    )


def test_append_delivery_shuffles_once_and_skips_shuffle_on_replay(
    sources, warehouse, wide_shuffles
):
    existing_rows = [report(n, 1) for n in (None, 0, *range(100))]
    warehouse.replace(REPORTS_TABLE, with_year(sources(existing_rows)), YEAR_COLUMN)
    incoming_df = sources([report(n, tonnes) for n in range(200) for tonnes in (2, 3)])
    for expected_shuffles in (1, 0):
        loaded_df = facility_store.append_delivery(incoming_df, warehouse)
        assert wide_shuffles[REPORTS_TABLE] == expected_shuffles
        assert_same_rows(
            loaded_df.groupBy("emissions_quantity").count(), [(1.0, 102), (3.0, 100)]
        )


def test_append_new_keys_handles_hot_keys_and_null_partition(
    spark, warehouse, configure
):
    configure({ROWS_PER_TASK: 100})
    schema = "id int, value int, day int"
    warehouse.replace("t", spark.createDataFrame([(1, 0, 1), (5, 0, 2)], schema), "day")
    rows = [(key, value, 1) for key in (1, 2) for value in range(200)] + [
        (3, 7, None),
        (5, 9, 2),
    ]
    loaded_df = append_new_keys(
        warehouse, "t", spark.createDataFrame(rows, schema), ["id"], "day"
    )
    assert_same_rows(loaded_df, [(1, 0, 1), (2, 199, 1), (3, 7, None), (5, 0, 2)])


@pytest.mark.parametrize("hot_rows", [0, 5_000])
def test_duplicate_key_check_limits_rows_per_task(spark, configure, hot_rows):
    configure({ROWS_PER_TASK: 1_000})
    keys = [*range(2_000), *range(2_500), None, None] + [0] * hot_rows
    duplicates_df = repeated_keys(
        spark.createDataFrame([(key,) for key in keys], "key int"), ["key"]
    )
    result_rows = duplicates_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in result_rows],
        [(0, 2 + hot_rows), *((key, 2) for key in range(1, 2_000))],
    )
    assert max(Counter(row.task for row in result_rows).values()) <= 500
