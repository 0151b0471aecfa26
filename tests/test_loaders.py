"""Test the loaders with synthetic files and API pages."""

import json
from datetime import date, datetime
from math import nan
from random import Random

import pytest

from airledger.analytics import jobs as analytics
from airledger.definitions import load_definition
from airledger.ingest import jobs
from airledger.plans import jobs as plans
from airledger.quality import jobs as quality
from airledger.sources.schemas import SCHEMAS
from airledger.sources.tables import RawTables
from tests import builders, odd_data
from tests.builders import Stopped
from tests.comparison import assert_matches_sql, assert_same_rows

TOTALS_FILES = {
    "totals/a.csv": [
        "Title,,",
        ',Alpha,"Beta, Rep."',
        "1990,1.5,",
        "1991.0,x,0",
        "Notes,,",
    ]
}


def make_sources_path(name):
    return f"sectors/power/{name}_emissions_sources_v5_6_0.csv"


def make_page_json(*records):
    return json.dumps([{"page": 1}, records])


def make_population_record(country, year, value):
    return {
        "indicator": {"id": "SP.POP.TOTL"},
        "country": {"value": country},
        "date": year,
        "value": value,
    }


@pytest.fixture
def store(warehouse):
    return warehouse.folder.location


def test_totals_are_unpivoted_and_overwritten_on_rerun(spark, landing, store):
    landing_dir = landing(TOTALS_FILES)
    for _ in range(2):
        assert_same_rows(
            jobs.load_national_totals(spark, landing_dir, store),
            [(1990, "Alpha", 1.5), (1991, "Beta, Rep.", 0.0)],
        )


def test_files_are_routed_by_name_after_stripping_version_tag(spark, landing):
    expected_kinds = {
        "sectors/waste/a_emissions_sources_v9.csv": "sources",
        "sectors/waste/a_emissions_sources_ownership_v9.csv": "ownership",
        "sectors/waste/a_emissions_sources_confidence.csv": "confidence",
        "sectors/waste/a_v9_country_emissions.csv": "country",
        "sectors/waste/a_country_emissions_v5_6_0.csv": None,
    }
    manifest_df = jobs.landing_manifest(
        spark, landing(dict.fromkeys(expected_kinds, ["a"])), version_tag="_v9"
    )
    assert dict(manifest_df.select("path", "kind").collect()) == expected_kinds


def test_sector_load_unions_by_name_casts_types_and_rejects_invalid_files(
    spark, landing, warehouse, store
):
    files = {
        make_sources_path("a"): ["source_id,capacity,Source Name,runs", "1,2,007,3"],
        make_sources_path("b"): ["CAPACITY,source-id,Is*New", "2.5,2,TRUE", "NA,3"],
        make_sources_path("c"): ["source_id,capacity,lost", "4,text,1", "x,1,1"],
        make_sources_path("d"): ["source_id,Source ID", "5,5"],
        "sectors/power/a_emissions_sources_confidence.csv": [
            "source_id,capacity",
            "1,3",
        ],
    }
    report_df = jobs.load_sector_files(
        spark, landing(files), store, text_columns=["source_name"]
    )
    assert_same_rows(
        report_df.filter("target_table = 'ct_power_sources'").drop("target_table"),
        [
            (make_sources_path("a"), "loaded", 1, 0, 1),
            (make_sources_path("b"), "loaded", 2, 0, 2),
            (make_sources_path("c"), "bad_records", 2, 1, 0),
            (make_sources_path("d"), "bad_header", 1, None, 0),
        ],
    )
    sources_df = warehouse.read("ct_power_sources").drop("_source_file")
    expected_types = {
        "capacity": "double",
        "is_new": "boolean",
        "runs": "bigint",
        "source_id": "bigint",
        "source_name": "string",
    }
    assert sources_df.dtypes == list(expected_types.items())
    assert_same_rows(
        sources_df,
        [
            (2.0, None, 3, 1, "007"),
            (2.5, True, None, 2, None),
            (None, None, None, 3, None),
        ],
    )
    assert_same_rows(
        warehouse.read("ct_power_confidence"),
        [("3", 1, "a_emissions_sources_confidence.csv")],
    )


def test_skips_files_larger_than_max_file_bytes(spark, landing, caplog):
    landing_dir = landing(
        {
            make_sources_path("ten"): ["gas", "co2", "x"],
            make_sources_path("eleven"): ["gas", "co2", "xx"],
        }
    )
    report_df = jobs.load_sector_files(spark, landing_dir, max_file_bytes=10)
    assert f"{make_sources_path('eleven')} is left out as too_large" in caplog.text
    assert_same_rows(
        report_df.select("path", "status", "rows_loaded"),
        [
            (make_sources_path("ten"), "loaded", 2),
            (make_sources_path("eleven"), "too_large", 0),
        ],
    )


def test_interrupted_load_can_be_retried_and_tables_mirror_landing_zone(
    spark, landing, store, stop_before
):
    landing_dir = landing(
        TOTALS_FILES
        | {make_sources_path("a"): ["source_id,emissions_quantity", "1,2.5", "1,2.5"]}
    )
    stop_before("sector_load_report")
    with pytest.raises(Stopped):
        jobs.load_landing_zone(spark, landing_dir, store)
    expected = [("national_totals", 1, 2, 3, 1.5), ("ct_power_sources", 1, 2, 3, 5.0)]
    assert_same_rows(jobs.load_landing_zone(spark, landing_dir, store), expected)

    assert_same_rows(
        jobs.load_landing_zone(spark, landing(TOTALS_FILES), store), expected[:1]
    )
    assert RawTables.open(spark, store)["sector_sources"].isEmpty()


def test_every_record_is_either_valid_or_quarantined(spark, landing, warehouse, store):
    path = make_sources_path("a")
    quality.enforce_schema(
        spark,
        landing({path: ["Source ID,lat", "1,2.5", "2,north", "NA,1", "3,1,1"]}),
        store,
    )
    assert_same_rows(
        warehouse.read("valid_sources").select("source_id", "lat", "_path", "_line_no"),
        [(1, 2.5, path, 2)],
    )
    header = ["source_id", "lat"]
    assert_same_rows(
        warehouse.read("quarantined_records"),
        [
            (path, 3, "bad_type", header, ["2", "north"]),
            (path, 4, "missing_key", header, ["NA", "1"]),
            (path, 5, "extra_fields", header, ["3", "1", "1"]),
        ],
    )


def test_enforce_schema_clears_valid_records_from_previous_run(
    spark, landing, warehouse, store
):
    quality.enforce_schema(
        spark, landing({make_sources_path("a"): ["source_id", "1"]}), store
    )
    assert quality.enforce_schema(spark, landing(TOTALS_FILES), store).isEmpty()
    assert warehouse.read("valid_sources").isEmpty()


def test_keeps_latest_record_and_reports_unreadable_pages(
    spark, landing, warehouse, store
):
    countries = [
        {"name": "Alpha", "id": "OLD", "region": {"value": "North"}},
        {"name": "Alpha", "id": "AAA"},
    ]
    initial_records = [
        make_population_record("Alpha", "2020", 1),
        make_population_record("Alpha", "2021", 2),
        make_population_record("Alpha", "2022", 3),
    ]
    pages = [
        (1, "country", make_page_json(*countries)),
        (2, "indicator", make_page_json(*initial_records)),
        (
            10,
            "indicator",
            make_page_json(
                make_population_record("Alpha", "2021", None),
                make_population_record("Beta", "2020-06", 5),
            ),
        ),
        (
            11,
            "indicator",
            make_page_json(make_population_record("Alpha", "2020", 9))[:-1],
        ),
    ]
    context_df = jobs.load_indicator_context(
        spark, landing(pages=pages), store, years=(2020, 2021)
    )
    assert_same_rows(
        context_df.select("country", "iso3_code", "region", "year", "population"),
        [("Alpha", "AAA", "", 2020, 1.0), ("Beta", None, None, 2020, 5.0)],
    )
    assert_same_rows(
        warehouse.read("unreadable_pages"), [(11, "indicator", "not_a_json_array")]
    )


def test_page_order_is_preserved_across_full_bigint_range(spark, tables):
    values_by_page = {-(2**63): [1, 2], 2**63 - 2: [3, 4, 5], 2**63 - 1: [6, 7]}
    pages = [
        (
            page_id,
            "indicator",
            None,
            make_page_json(
                *(
                    make_population_record("Alpha", "2020", value)
                    for value in page_values
                )
            ),
        )
        for page_id, page_values in values_by_page.items()
    ]
    assert_same_rows(
        jobs.load_indicator_context(spark, tables(indicator_pages=pages)).select(
            "population"
        ),
        [(7.0,)],
    )


def test_pipeline_matches_sql_definition_when_reading_raw_files(spark, tmp_path):
    content = odd_data.make_landed_files(Random(2)), odd_data.pages(Random(2))
    facts_df = plans.landing_to_fact(
        spark, builders.write_files(tmp_path / "files", *content)
    )
    assert assert_matches_sql(
        facts_df,
        load_definition("plans.landing_to_fact"),
        builders.write_archive(tmp_path, *content),
    )


def test_pipeline_resumes_after_interruptions_and_restarts_on_new_files(
    spark, tmp_path, warehouse, store, stop_before
):
    inventory = [
        "iso3_country,gas,start_time,emissions_quantity",
        "AAA,co2,1990-01-01,4",
    ]
    files = TOTALS_FILES | {"sectors/waste/country_emissions.csv": inventory}
    pages = [
        (1, "country", make_page_json({"name": "Alpha", "id": "AAA"})),
        (2, "indicator", make_page_json(make_population_record("Alpha", "1990", 1))),
    ]
    landing_dir = builders.write_files(tmp_path / "zone", files, pages)
    for table in ("ct_waste_country", "quality_report", "fct_country_year"):
        stop_before(table)
        with pytest.raises(Stopped):
            plans.landing_to_fact(spark, landing_dir, store)
        assert not warehouse.has("fct_country_year")
    loaded_files = warehouse.read("national_totals").inputFiles()

    facts_df = plans.landing_to_fact(spark, landing_dir, store).select(
        "country_name", "waste_emission_tonnes"
    )
    assert_same_rows(facts_df, [("Alpha", 4.0), ("Beta, Rep.", None)])
    assert warehouse.read("national_totals").inputFiles() == loaded_files
    assert warehouse.read("quality_report").count() == 14

    builders.write_files(
        tmp_path / "zone", {"totals/b.csv": ["Title", ",Gamma", "1990,3"]}
    )
    assert plans.landing_to_fact(spark, landing_dir, store).count() == 3


def test_missing_grid_variable_is_flattened_to_nulls(spark, tmp_path):
    grid = (
        "gb_monthly.nc",
        datetime(2020, 1, 1, 6),
        [61.0, 50.0],
        [-8.0, 2.0],
        [[1.0, 2.0], [3.0, nan]],
    )
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in SCHEMAS["weather_grids"].items()
        if name != "tp"
    )
    spark.createDataFrame([grid], schema).write.parquet(
        str(tmp_path / "weather_grids.parquet")
    )
    cells = [(61.0, -8.0, 1.0), (61.0, 2.0, 2.0), (50.0, -8.0, 3.0), (50.0, 2.0, None)]
    expected = [("gb", date(2020, 1, 1), *cell, None) for cell in cells]
    assert_same_rows(jobs.load_weather_grid(spark, str(tmp_path)).drop("id"), expected)


def test_weather_load_is_idempotent_and_order_independent(spark, tables, store):
    def make_grid_row(file_name, year, temperature, precipitation):
        return (
            file_name,
            datetime(year, 1, 1),
            [50.0],
            [0.0],
            [[temperature]],
            [[precipitation]],
        )

    first_batch = [
        make_grid_row("gb_a", 2020, 1.0, 0.5),
        make_grid_row("gb_a", 2021, 1.0, 0.5),
        make_grid_row("fr_a", 2021, 7.0, 0.25),
    ]
    second_batch = [make_grid_row("gb_b", 2021, 2.0, nan)]
    for batch in (second_batch, first_batch, second_batch):
        weather_df = jobs.load_weather_grid(spark, tables(weather_grids=batch), store)
    assert_same_rows(
        weather_df,
        jobs.load_weather_grid(spark, tables(weather_grids=first_batch + second_batch)),
    )
    assert_same_rows(
        weather_df.select("temperature_2m", "total_precipitation"),
        [(1.0, 0.5), (2.0, 0.5), (7.0, 0.25)],
    )


def test_positive_and_negative_zero_coordinates_are_deduplicated(spark, tables):
    grid = ("gb", datetime(2020, 1, 1), [50.0], [0.0, -0.0], [[1.0, 2.0]], None)
    cells_df = jobs.load_weather_grid(spark, tables(weather_grids=[grid]))
    assert_same_rows(
        cells_df.select("id", "temperature_2m"), [("gb_2020-01-01_50.0_0.0", 2.0)]
    )


def test_weather_analytics_match_between_warehouse_and_raw_grids(
    spark, tmp_path, store
):
    data_dir = odd_data.write(tmp_path / "odd")
    jobs.load_weather_grid(spark, data_dir, store)
    assert_same_rows(
        analytics.weather_country_month(spark, store),
        analytics.weather_country_month(spark, data_dir),
    )


def test_grid_subset_can_cross_antimeridian(spark, tables):
    grids = [
        (
            "fj",
            datetime(2020, month, 1),
            [0.0],
            [170.0, 179.0, -179.0],
            [[1.0, 2.0, 3.0]],
            None,
        )
        for month in (1, 2)
    ]
    request = {
        "variables": ["t2m"],
        "years": [2020],
        "months": [2],
        "north": 0,
        "south": 0,
        "west": 175,
        "east": -179,
    }
    cells_df = jobs.grid_subset(spark, tables(weather_grids=grids), **request)
    assert_same_rows(
        cells_df,
        [
            ("fj", datetime(2020, 2, 1), 0.0, 179.0, 2.0),
            ("fj", datetime(2020, 2, 1), 0.0, -179.0, 3.0),
        ],
    )
