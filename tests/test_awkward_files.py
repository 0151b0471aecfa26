"""Ingestion tests for unusual file names, wide, malformed and unreadable files, and partial releases. All files are synthetic."""

import re
from datetime import datetime

import pytest

from airledger.analytics import jobs as analytics
from airledger.ingest import jobs
from airledger.ingest.sector_files import load_sector_files
from airledger.ingest.sector_records import SectorFiles
from airledger.ingest.sector_validation import ValidationResult
from airledger.plans import jobs as plans
from airledger.sources.landing import LandingFolder, LandingZone, encode_landing_path
from airledger.streaming import jobs as streaming
from tests import builders
from tests.comparison import assert_same_rows, get_physical_plan

INVENTORY_LINES = [
    "iso3_country,gas,start_time,emissions_quantity",
    "AAA,co2,2020-01-01,4",
]
TOTALS_LINES = ["Title", ",Alpha", "2020,1"]
POWER = "sectors/power/country_emissions.csv"
WASTE = "sectors/waste/country_emissions.csv"
PLANTS_PATH = "sectors/power/emissions_sources.csv"


@pytest.fixture
def store(warehouse):
    return warehouse.folder.location


def test_file_names_hidden_by_spark_load_consistently_in_batch_stream_and_archive(
    spark, tmp_path, store
):
    names = [
        f"{prefix}country_emissions.csv"
        for prefix in ("_v5_6_0_", ".", "2024-01-01T10:00_", "%5F", "5%_")
    ]
    files = {f"sectors/power/{name}": INVENTORY_LINES for name in names} | {
        "totals/_b": TOTALS_LINES,
        "totals/a._COPYING_": TOTALS_LINES,
    }
    landing_dir = builders.write_files(
        tmp_path / "zone",
        {encode_landing_path(path): lines for path, lines in files.items()},
    )

    summary_df = jobs.load_landing_zone(spark, landing_dir, store)
    assert_same_rows(
        summary_df,
        [("national_totals", 2, 2, 3, 2.0), ("ct_power_country", 5, 5, 5, 20.0)],
    )
    assert_same_rows(
        streaming.stream_landing_files(spark, landing_dir).select("_source_file"),
        [(name,) for name in names],
    )
    archive = builders.write_archive(tmp_path / "archive", files)
    assert_same_rows(
        jobs.load_sector_files(spark, landing_dir),
        jobs.load_sector_files(spark, archive),
    )


def test_load_logs_skipped_files_and_continues_after_unreadable_file(
    spark, tmp_path, warehouse, store, caplog
):
    colon_path = "sectors/power/10:00_country_emissions.csv"
    skipped_paths = [
        "sectors/power/_country_emissions.csv",
        "sectors/power/country_emissions_v9.csv",
    ]
    files = dict.fromkeys([POWER, colon_path, *skipped_paths], INVENTORY_LINES) | {
        "totals/a": TOTALS_LINES,
        "totals/no_archive.gz": TOTALS_LINES,
    }
    landing_dir = builders.write_files(tmp_path / "zone", files)

    summary_df = jobs.load_landing_zone(spark, landing_dir, store)
    assert_same_rows(
        summary_df,
        [("national_totals", 1, 1, 3, 1.0), ("ct_power_country", 1, 1, 5, 4.0)],
    )
    assert all(
        name in caplog.text
        for name in [
            *skipped_paths,
            colon_path,
            "no_archive.gz",
            "buildings, transportation, waste",
        ]
    )
    assert streaming.stream_landing_files(spark, landing_dir, store).count() == 1
    for report_table in ("sector_load_report", "landed_country_report"):
        assert dict(
            warehouse.read(report_table).select("path", "status").collect()
        ) == {POWER: "loaded", colon_path: "unreadable"}


def test_rejected_wide_file_adds_no_columns_to_query_plans(spark, landing):
    def get_plan_signature(files):
        parsed = SectorFiles.read(LandingZone.open(spark, landing(files)))
        (typed_df,) = ValidationResult.of(parsed).typed_tables().values()
        return (
            parsed.records.columns,
            typed_df.columns,
            len(re.findall(r"#\d+", get_physical_plan(typed_df, "formatted"))),
        )

    valid_files = {POWER: ["year,own", "2020,1"]}
    wide_files = {
        WASTE: [",".join(["year", *(f"c{index}" for index in range(500))]), "no year"]
    }
    assert get_plan_signature(valid_files | wide_files) == get_plan_signature(
        valid_files
    )


def test_large_file_with_unclosed_quote_is_rejected_without_building_oversized_record(
    spark, tmp_path, warehouse
):
    files = {
        POWER: INVENTORY_LINES,
        WASTE: ["gas,sector", 'co2,"open', *["co2,waste"] * 500],
    }
    landing_dir = builders.write_files(tmp_path / "zone", files)
    landing_zone = LandingFolder(
        spark, landing_dir, whole_file_bytes=0, max_record_bytes=999
    )
    assert_same_rows(
        landing_zone.records("sectors/waste/"),
        [(WASTE, 1, "gas,sector"), (WASTE, 2, None)],
    )
    report_df = load_sector_files(landing_zone, warehouse).select(
        "path", "status", "rows_loaded"
    )
    assert_same_rows(report_df, [(POWER, "loaded", 1), (WASTE, "bad_records", 0)])


def test_facility_load_preserves_strings_and_report_rows_for_other_file_kinds(
    spark, landing, warehouse, store
):
    landing_dir = landing(
        {POWER: INVENTORY_LINES, PLANTS_PATH: ["source_id,source_name", "1,007"]}
    )
    jobs.load_sector_files(spark, landing_dir, store)
    assert warehouse.read("ct_power_sources").first().source_name == 7
    assert (
        jobs.load_facility_rows(spark, landing_dir, store).first().source_name == "007"
    )
    assert_same_rows(
        warehouse.read("sector_load_report").select("path"), [(POWER,), (PLANTS_PATH,)]
    )


def test_partial_release_overwrites_only_supplied_tables(
    spark, tmp_path, warehouse, store, stop_before
):
    initial_files = {
        "totals/a": TOTALS_LINES,
        POWER: INVENTORY_LINES,
        WASTE: INVENTORY_LINES,
    }
    jobs.load_landing_zone(
        spark, builders.write_files(tmp_path / "first", initial_files), store
    )
    files = {
        POWER: [*INVENTORY_LINES, INVENTORY_LINES[1]],
        WASTE: ["year", "x"],
        "sectors/power/x.csv": ["a"],
        "notes": ["a"],
    }
    release_dir = builders.write_files(
        tmp_path / "release", files | {"weather_grids.parquet/cut.parquet": ["PAR1"]}
    )
    grid = ("gb_1", datetime(2020, 1, 1), [50.0], [0.0, 1.0, 2.0], None, None)
    builders.write_rows(
        tmp_path / "release/weather_grids.parquet/whole.parquet",
        "weather_grids",
        [grid],
    )

    stop_before("ct_power_country")
    with pytest.raises(builders.Stopped):
        jobs.refresh_raw_store(spark, release_dir, store)
    assert warehouse.read("ct_power_country").count() == 1
    assert_same_rows(
        jobs.refresh_raw_store(spark, release_dir, store),
        [
            ("file", POWER, "loaded", None),
            ("file", WASTE, "bad_records", None),
            ("file", "notes", "ignored", None),
            ("file", "sectors/power/x.csv", "unknown_name", None),
            ("file", "gb_1", "loaded", None),
            ("file", "weather_grids.parquet/cut.parquet", "unreadable", None),
            *(
                ("folder", f"sectors/{name}", "absent", None)
                for name in ("agriculture", "buildings", "transportation")
            ),
            ("table", "ct_power_country", "written", 2),
            ("table", "weather", "written", 3),
            ("table", "ct_waste_country", "kept", 1),
            ("table", "national_totals", "kept", 1),
        ],
    )


def test_analytics_use_only_co2_and_warn_on_stale_fact_table(
    spark, tables, landing, caplog
):
    base_row = {
        "iso3_country": "AAA",
        "sector": "power",
        "start_time": datetime(2020, 1, 1),
    }
    data_dir = tables(
        national_totals=[(2020, "Alpha", 1.0)],
        indicator_context=[{"country": "Alpha", "iso3_code": "AAA", "year": 2020}],
        sector_country=[
            base_row | {"gas": gas, "emissions_quantity": tonnes}
            for gas, tonnes in [("co2", 5e5), ("ch4", 7)]
        ],
    )
    plans.fct_country_year(spark, data_dir, data_dir)
    assert (
        plans.fct_country_year(spark, data_dir, data_dir, gas="ch4")
        .first()
        .power_emission_tonnes
        == 7
    )
    assert analytics.sector_mix(spark, data_dir).first().share_pct == 50
    assert "older than" not in caplog.text
    jobs.load_national_totals(spark, landing({"totals/a": TOTALS_LINES}), data_dir)
    analytics.top_emitters(spark, data_dir)
    assert "older than national_totals" in caplog.text
