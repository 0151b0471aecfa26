from datetime import datetime

import pytest

from airledger.operators.keyed import read_affected_partitions
from airledger.operators.limits import BROADCAST_BYTES
from airledger.plans import facility_store, jobs
from airledger.plans.facility_store import (
    CLEANED_TABLE,
    REPORT_KEY,
    REPORTS_TABLE,
    YEAR_COLUMN,
)
from airledger.sources.tables import RawTables
from tests.builders import Stopped
from tests.comparison import assert_same_rows, get_physical_plan

EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 1)


def report(source_id, tonnes, modified=None, year=2020, **overrides):
    key = {"source_id": source_id, "gas": "co2", "start_time": datetime(year, 1, 1)}
    defaults = {"iso3_country": "AAA", "sector": "power"}
    return (
        key
        | defaults
        | {"emissions_quantity": tonnes, "modified_date": modified}
        | overrides
    )


@pytest.fixture
def sources(spark, tables):
    return lambda *rows: RawTables.open(spark, tables(sector_sources=rows))[
        "sector_sources"
    ]


def get_partition_files(df, year):
    return {file for file in df.inputFiles() if f"/emission_year={year}/" in file}


def test_stores_entire_latest_report_and_quarantines_null_keys(sources, warehouse):
    reports_df = sources(
        report(1, 9, EARLY, source_name="old"),
        report(1, 2, LATE, lat=5),
        report(1, 99),
        report(None, 4),
    )
    stored_df = facility_store.write_current_reports(reports_df, warehouse)
    assert_same_rows(
        stored_df.select("source_id", "emissions_quantity", "source_name", "lat"),
        [(1, 2.0, None, 5.0)],
    )
    assert_same_rows(
        warehouse.read("facility_reports_unkeyed").select("emissions_quantity"),
        [(4.0,)],
    )


def test_append_delivery_inserts_only_new_keys_and_is_idempotent(
    sources, warehouse, stop_before
):
    before_df = facility_store.append_delivery(sources(report(1, 1)), warehouse)
    delivery_df = sources(
        report(1, 50, LATE), report(2, 2, LATE), report(2, 60), report(None, 70)
    )
    stop_before(REPORTS_TABLE)
    with pytest.raises(Stopped):
        facility_store.append_delivery(delivery_df, warehouse)
    loaded_df, reloaded_df = (
        facility_store.append_delivery(delivery_df, warehouse) for _ in range(2)
    )
    assert_same_rows(
        reloaded_df.select("source_id", "emissions_quantity"), [(1, 1.0), (2, 2.0)]
    )
    assert_same_rows(
        facility_store.summarize_load(before_df, loaded_df, reloaded_df),
        [("co2", 2020, 1, 1, 2, 3.0)],
    )
    assert warehouse.read("facility_delivery_unkeyed").count() == 1


def test_ingest_summary_accounts_for_every_input_row(sources, warehouse):
    first_df = facility_store.ingest_delivery(
        sources(report(1, 1), report(9, 9, year=2019)), warehouse
    )
    delivery_df = sources(
        report(1, 50, LATE),
        report(2, 2, LATE),
        report(2, 60),
        report(None, 7),
        report(3, 8, gas=None),
    )
    second_df, rerun_df = (
        facility_store.ingest_delivery(delivery_df.drop("lat", "capacity"), warehouse)
        for _ in range(2)
    )
    assert_same_rows(
        first_df, [("co2", 2020, 1, 0, 1, 0, 1, 1.0), ("co2", 2019, 1, 0, 1, 0, 1, 9.0)]
    )
    assert_same_rows(
        second_df,
        [("co2", 2020, 4, 1, 1, 2, 2, 3.0), (None, 2020, 1, 1, 0, 0, 0, None)],
    )
    assert_same_rows(
        rerun_df, [("co2", 2020, 4, 1, 0, 3, 2, 3.0), (None, 2020, 1, 1, 0, 0, 0, None)]
    )


@pytest.mark.parametrize("broadcast_bytes, compared", [(1_000, [1]), (0, [1, 2])])
def test_prunes_partitions_by_year_and_filters_by_key_when_delivery_is_small(
    sources, warehouse, configure, broadcast_bytes, compared
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    facility_store.write_current_reports(
        sources(report(1, 1), report(2, 2), report(3, 3, year=2019)), warehouse
    )
    delivery_df = sources(report(1, 10), report(4, 40))
    stored_df = read_affected_partitions(
        warehouse,
        REPORTS_TABLE,
        facility_store.with_year(delivery_df),
        YEAR_COLUMN,
        REPORT_KEY,
    )
    assert sorted(row.source_id for row in stored_df.collect()) == compared
    assert facility_store.append_delivery(delivery_df, warehouse).count() == 4


def test_merge_release_is_atomic(sources, warehouse, stop_before):
    existing_rows = [
        report(1, 1, EARLY),
        report(2, 2, LATE),
        report(3, 3, EARLY),
        report(4, 4),
        report(5, 5, year=2019),
    ]
    before_df = facility_store.write_current_reports(sources(*existing_rows), warehouse)
    release_df = sources(
        report(1, None, EARLY),
        report(2, 20, EARLY),
        report(3, 30),
        report(4, 40),
        report(6, 60, year=2021),
    )
    stop_before(REPORTS_TABLE)
    with pytest.raises(Stopped):
        facility_store.merge_release(release_df, warehouse)
    assert_same_rows(warehouse.read(REPORTS_TABLE), before_df)

    merged_df = facility_store.merge_release(release_df, warehouse)
    assert_same_rows(
        merged_df.select("source_id", "emissions_quantity", "action"),
        [
            (1, None, "updated"),
            (2, 2.0, "stale"),
            (3, 3.0, "stale"),
            (4, 40.0, "updated"),
            (5, 5.0, "kept"),
            (6, 60.0, "inserted"),
        ],
    )
    assert get_partition_files(
        warehouse.read(REPORTS_TABLE), 2019
    ) == get_partition_files(before_df, 2019)
    assert_same_rows(
        facility_store.merge_release(release_df, warehouse).drop("action"),
        merged_df.drop("action"),
    )


def test_refreshing_one_year_leaves_other_partitions_unchanged(
    spark, tables, warehouse
):
    location = warehouse.folder.location
    jobs.partitioned_store(
        spark,
        tables(sector_sources=[report(1, 1, year=2019), report(1, 2), report(1, 2)]),
        location,
    )
    before_df = warehouse.read(CLEANED_TABLE)
    summary_df = jobs.partitioned_store(
        spark,
        tables(sector_sources=[report(1, 10, year=2019), report(1, 20)]),
        location,
    )
    assert_same_rows(
        summary_df,
        [(2019, "power", "co2", 1, 1, 1.0), (2020, "power", "co2", 1, 1, 20.0)],
    )
    assert get_partition_files(
        warehouse.read(CLEANED_TABLE), 2019
    ) == get_partition_files(before_df, 2019)
    assert "PartitionFilters: [isnotnull(emission_year" in get_physical_plan(
        before_df.filter("emission_year = 2019"), "formatted"
    )
