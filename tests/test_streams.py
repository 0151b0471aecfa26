"""Tests that streaming results match batch results across multiple micro-batches and a mid-batch failure."""

import os
import shutil
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from airledger.definitions import load_definition
from airledger.ingest import jobs as ingest
from airledger.sources.tables import RawTables, stream_table
from airledger.streaming import batches, emission_totals, jobs, landing_files, readings
from tests import builders, odd_data
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "job, stop_at",
    [
        ("stream_ingest", readings.UNTIMED_TABLE),
        ("stream_hourly_air_quality", readings.HOURLY_TABLE),
        ("stream_emission_totals", emission_totals.TOTALS_TABLE),
        ("stream_emission_totals", emission_totals.REPORT_LOG_TABLE),
    ],
)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, tmp_path, warehouse, stop_before, job, stop_at
):
    if job == "stream_emission_totals":
        table, rows = "sector_sources", odd_data.make_facility_reports(Random(3), 900)
    else:
        table, rows = "sensor_readings", odd_data.sensor_readings(Random(3))

    def run_stream():
        return getattr(jobs, job)(spark, str(tmp_path), warehouse.folder.location)

    for batch in range(3):
        file = tmp_path / f"{table}.parquet" / f"{batch}.parquet"
        builders.write_rows(file, table, rows[batch::3])
        # Set each file's modification time a year before the previous one's, as can happen in a backfill.
        os.utime(file, (file.stat().st_mtime - batch * 366 * 86_400,) * 2)
        if batch == 1:
            stop_before(stop_at)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream()
        else:
            assert assert_matches_sql(
                run_stream(), load_definition(f"streaming.{job}"), str(tmp_path)
            )

    if table == "sensor_readings":
        null_event_time_ids = {
            (reading_id,)
            for reading_id, *_, event_time, _ in rows
            if event_time is None
        }
        assert_same_rows(
            warehouse.read(readings.UNTIMED_TABLE).select("reading_id"),
            list(null_event_time_ids),
        )


def test_revision_retracts_previous_value_without_precision_loss(
    spark, tmp_path, warehouse
):
    def process_reports(month, *reports):
        base_row = {
            "gas": "co2",
            "start_time": datetime(2020, 1, 1),
            "modified_date": datetime(2021, month, 1),
        }
        rows = [
            base_row
            | dict(zip(("source_id", "iso3_country", "emissions_quantity"), report))
            for report in reports
        ]
        builders.write_rows(
            tmp_path / "sector_sources.parquet" / f"{month}.parquet",
            "sector_sources",
            rows,
        )
        totals_df = jobs.stream_emission_totals(
            spark, str(tmp_path), warehouse.folder.location
        )
        return sorted(map(tuple, totals_df.drop("gas", "emission_year").collect()))

    process_reports(
        2, (1, "AAA", 1e17), (2, "AAA", 0.25), (3, "BBB", 1e200), (4, "CCC", 3e-12)
    )
    expected = [("AAA", 3, 3, 0.75), ("CCC", 1, 1, 3e-12)]
    assert process_reports(3, (1, "AAA", 0.5), (3, "AAA", None)) == expected
    assert process_reports(1, (1, "BBB", 77.0)) == expected


def test_stream_skips_no_records_after_checkpoint_is_deleted(
    spark, tmp_path, warehouse
):
    for reading_id in (1, 2):
        reading = (
            reading_id,
            1,
            "AAA",
            "co2",
            400.0,
            datetime(2024, 1, 1),
            datetime(2024, 1, 1),
        )
        builders.write_rows(
            tmp_path / f"sensor_readings.parquet/{reading_id}.parquet",
            "sensor_readings",
            [reading],
        )
        ingested_df = jobs.stream_ingest(
            spark, str(tmp_path), warehouse.folder.location
        )
        shutil.rmtree(tmp_path / "warehouse" / "_streams")
    assert_same_rows(ingested_df.select("reading_id"), [(1,), (2,)])


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path, warehouse):
    def write_readings_file(file_name, *ids):
        rows = [
            (
                reading_id,
                1,
                "AAA",
                "co2",
                400.0,
                datetime(2024, 1, 1),
                datetime(2024, 1, 1),
            )
            for reading_id in ids
        ]
        builders.write_rows(tmp_path / file_name, "sensor_readings", rows)
        (tmp_path / file_name).rename(tmp_path / "sensor_readings.parquet" / file_name)

    (tmp_path / "sensor_readings.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "sensor_readings")
    query = batches.start(
        "live", stream_df, warehouse, readings.land, every="100 milliseconds"
    )
    try:
        for file_name, ids in {"a.parquet": (1, 2), "b.parquet": (2, 3)}.items():
            write_readings_file(file_name, *ids)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(readings.LANDED_TABLE).select("reading_id"), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize("kind", ["country", "sources"])
def test_landing_files_are_loaded_exactly_once(
    spark, tmp_path, warehouse, stop_before, kind
):
    files = list(odd_data.make_landed_files(Random(4)).items())
    landing_dir = tmp_path / "zone"

    def run_stream():
        return jobs.stream_landing_files(
            spark, str(landing_dir), warehouse.folder.location, kind=kind
        )

    landing_dir.mkdir()
    assert run_stream().isEmpty()
    builders.write_files(landing_dir, dict(files[::2]))
    stop_before(landing_files.get_report_table_name(kind))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    builders.write_files(landing_dir, dict(files[1::2]))
    for path, _ in files[1::2]:
        # Simulate files copied in with their old modification times preserved.
        os.utime(landing_dir / path, (1e9, 1e9))
    streamed_df = run_stream()

    batch_report_df = ingest.load_sector_files(
        spark, str(landing_dir), str(tmp_path / "at once"), kinds=[kind]
    )
    assert_same_rows(
        streamed_df,
        RawTables.open(spark, str(tmp_path / "at once"))[f"sector_{kind}"].select(
            *streamed_df.columns
        ),
    )
    assert_same_rows(
        warehouse.read(landing_files.get_report_table_name(kind)),
        batch_report_df.drop("rows_loaded"),
    )
    assert_same_rows(run_stream(), streamed_df)
