"""Tests for the staging models and fact tables, using a dataset small enough to verify by hand."""

from datetime import datetime
from math import nan

import pytest

from airledger.analytics import jobs as analytics
from airledger.analytics import sectors
from airledger.plans import facts, jobs, star
from airledger.quality.checks import DataCheckError
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse
from tests import builders
from tests.comparison import assert_same_rows

BASE_EMISSION_ROW = {
    "iso3_country": "AAA",
    "gas": "co2",
    "start_time": datetime(2020, 1, 1),
}


def make_emission_row(sector, subsector, tonnes, **overrides):
    return (
        BASE_EMISSION_ROW
        | {"sector": sector, "subsector": subsector, "emissions_quantity": tonnes}
        | overrides
    )


def make_farm_ownership_row(name, owner, share):
    base_row = {
        "sector": "agriculture",
        "iso3_country": "AAA",
        "source_subsector": "cattle",
    }
    return base_row | {
        "source_name": name,
        "parent_name": owner,
        "overall_share_percent": share,
    }


INPUT_TABLES = {
    "national_totals": [
        (2020, "Alpha", 10.0),
        (1989, "Alpha", 8.0),
        (2020, "Beta", 0.0),
        (2020, "Gamma Rep.", 5.0),
        (2020, None, 1.0),
        (2021, "Beta", nan),
    ],
    "indicator_context": [
        {"country": name, "iso3_code": code, "year": 2020}
        for name, code in {
            "Alpha": "AAA",
            "Beta": "BBB",
            "Gamma": "CCC",
            "Delta": None,
        }.items()
    ],
    "indicator_emissions": [
        {"country": "Alpha", "iso3_code": "AAA", "year": 2020, "co2_kt": 9.8},
        {"country": "Gamma", "iso3_code": "CCC", "year": 2020, "co2_kt": 4.9},
    ],
    "country_aliases": [(" gamma REP.", "CCC")],
    "sector_country": [
        make_emission_row("power", "grid", 100),
        make_emission_row("power", "heat", 55),
        make_emission_row("power", "grid", 2, gas="ch4"),
        make_emission_row("power", "grid", 7, iso3_country=None),
        make_emission_row("power", "grid", None, iso3_country="BBB"),
        make_emission_row("transportation", "air", 20),
        make_emission_row("waste", "landfill", 4),
        make_emission_row("buildings", "homes", 12),
        make_emission_row("agriculture", "cattle", 6),
        make_emission_row("agriculture", "rice", 1),
    ],
    "sector_sources": [
        make_emission_row("power", "grid", 60, source_id=1),
        make_emission_row("power", "grid", 30, source_id=2),
        make_emission_row("power", "heat", 45, source_id=3),
        make_emission_row("transportation", "air", 8, source_id=4, source_name="Hub"),
        make_emission_row("transportation", "air", 9, source_id=5, source_name="Hub"),
        make_emission_row("waste", "landfill", 3, source_id=6, capacity=500),
    ],
    "sector_ownership": [
        {
            "sector": "power",
            "source_id": 1,
            "parent_name": "P1",
            "parent_entity_type": "state",
        },
        {
            "sector": "power",
            "source_id": 1,
            "parent_name": "P2",
            "parent_entity_type": "private",
        },
        make_farm_ownership_row("Farm 1", "P1", 100),
        make_farm_ownership_row("Farm 2", "P1", 50),
        make_farm_ownership_row("Farm 2", None, nan),
    ],
}


@pytest.fixture(scope="module")
def case(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("case"), **INPUT_TABLES)


def test_agriculture_metrics_are_null_for_subsectors_without_farms(spark, case):
    jobs.stg_agriculture(spark, case)
    result_df = spark.sql(
        "SELECT subsector, facility_count, owner_count, avg_ownership_share FROM stg_agriculture"
    )
    assert_same_rows(result_df, [("cattle", 2, 1, 75.0), ("rice", None, None, None)])


def test_power_sums_plant_emissions_once_per_owner_and_distinguishes_zero_from_null(
    spark, case
):
    assert_same_rows(
        jobs.stg_power(spark, case).drop("iso3_country", "sector", "emission_year"),
        [
            ("grid", "co2", 100.0, 2, 2, 2, 150.0),
            ("heat", "co2", 55.0, 1, 0, 0, 45.0),
            ("grid", "ch4", 2.0, None, None, None, None),
        ],
    )


def test_transportation_counts_distinct_source_names_as_operators(spark, case):
    assert_same_rows(
        jobs.stg_transportation(spark, case),
        [("AAA", "transportation", "air", 2020, "co2", 20.0, 2, 1, 17.0)],
    )


def test_waste_sums_capacity(spark, case):
    assert_same_rows(
        jobs.stg_waste(spark, case),
        [("AAA", "waste", "landfill", 2020, "co2", 4.0, 1, 500.0)],
    )


@pytest.mark.parametrize(
    "job, tonnes",
    [
        (jobs.stg_power, [90.0, 45.0, None]),
        (jobs.stg_transportation, [17.0]),
        (jobs.stg_waste, [3.0]),
    ],
)
def test_facility_tonnes_option_adds_total_facility_emissions(spark, case, job, tonnes):
    result_df = job(spark, case, facility_tonnes=True).select(
        "facility_emission_tonnes"
    )
    assert_same_rows(result_df, [(value,) for value in tonnes])


def test_wide_fact_table_fans_out_totals_per_sector_row_combination(spark, case):
    counts_df = (
        jobs.fct_emissions_by_country(spark, case)
        .groupBy("country_name", "iso3", "emission_year")
        .count()
    )
    expected = [
        ("Alpha", "AAA", 2020, 6),
        ("Alpha", None, 1989, 1),
        ("Beta", "BBB", 2020, 1),
        ("Gamma Rep.", None, 2020, 1),
    ]
    assert_same_rows(counts_df, expected)


def test_country_year_facts_sum_emissions_and_recompute_counts(spark, case):
    facts_df = jobs.fct_country_year(spark, case)
    assert facts_df.count() == 4
    alpha_df = facts_df.filter("iso3 = 'AAA'").select(*facts.MEASURES)
    assert_same_rows(
        alpha_df, [(9.8, None, 7.0, 2, 155.0, 3, 2, 20.0, 2, 1, 4.0, 1, 12.0)]
    )
    assert_same_rows(
        sectors.dominant_sector(facts_df), analytics.dominant_sector(spark, case)
    )


def test_fact_measures_handle_shared_iso_codes_duplicates_and_nulls(spark, tables):
    # Synthetic edge cases: two countries share an ISO code, Beta's farm name and emissions are null, and Delta has no code.
    codes = {"Alpha": "AAA", "Alfa": "AAA", "Beta": "BBB", "Delta": None}
    country_years = [
        {"country": name, "iso3_code": codes[name], "year": year}
        for name in codes
        for year in (1990, 2020)
    ]
    unnamed_farms = [
        make_farm_ownership_row(None, None, None) | {"iso3_country": code}
        for code in ("AAA", "BBB", None)
    ]
    input_dir = tables(
        national_totals=[(row["year"], row["country"], 1.0) for row in country_years]
        * 2
        + [(1989, "Alpha", 1.0)],
        indicator_context=country_years,
        indicator_emissions=[
            country_years[1] | {"co2_kt": 3.0},
            country_years[3] | {"co2_kt": 4.0},
        ],
        sector_country=INPUT_TABLES["sector_country"] * 2,
        sector_ownership=INPUT_TABLES["sector_ownership"] * 2 + unnamed_farms,
    )
    result_df = jobs.fct_country_year(spark, input_dir).select(
        *facts.FACT_KEY,
        "wb_co2_kt",
        "power_emission_tonnes",
        "agriculture_facility_count"
    )
    expected = [
        (name, *row)
        for name in ("Alpha", "Alfa")
        for row in [(1990, None, None, 2), (2020, 4.0, 310.0, 2)]
    ]
    for year in (1990, 2020):
        expected += [("Beta", year, None, None, 0), ("Delta", year, None, None, None)]
    assert_same_rows(result_df, [*expected, ("Alpha", 1989, None, None, None)])


def test_facts_filter_by_gas_and_exclude_countries(spark, case):
    facts_df = jobs.fct_country_year(
        spark, case, gas="ch4", exclude=["Beta", "Gamma Rep."]
    )
    result_df = facts_df.select(
        "emission_year", "power_emission_tonnes", "power_facility_count"
    )
    assert_same_rows(result_df, [(1989, None, None), (2020, 2.0, None)])


@pytest.mark.parametrize(
    "measure",
    ["wb_co2_kt", "agriculture_facility_count", "transportation_operator_count"],
)
def test_single_measure_matches_full_fact_table(spark, case, measure):
    raw = RawTables.open(spark, case)
    single_measure_df = facts.country_year(raw, [measure])
    assert_same_rows(
        single_measure_df, facts.country_year(raw).select(*single_measure_df.columns)
    )


def test_facts_with_duplicate_keys_are_not_published(spark, tables, warehouse):
    input_dir = tables(
        **INPUT_TABLES | {"indicator_context": INPUT_TABLES["indicator_context"] * 2}
    )
    with pytest.raises(DataCheckError):
        jobs.fct_country_year(spark, input_dir, warehouse.folder.location)
    assert not warehouse.has(facts.COUNTRY_YEAR_TABLE)


def test_alias_joins_misspelled_country_to_its_indicators(spark, case):
    gamma_df = jobs.fct_country_year_resolved(spark, case).filter(
        "total_emissions_mtco2 = 5"
    )
    assert_same_rows(
        gamma_df.select("country_name", "iso3", "wb_co2_kt"), [("Gamma", "CCC", 4.9)]
    )


def test_top_emitters_defaults_to_latest_year_with_data(spark, case):
    top_df = analytics.top_emitters(spark, case).select("position", "country_name")
    assert_same_rows(top_df, [(1, "Alpha"), (2, "Gamma Rep."), (3, "Beta")])


def test_analytics_jobs_read_materialized_facts_instead_of_raw_tables(
    spark, case, warehouse
):
    warehouse_dir = warehouse.folder.location
    jobs.fct_country_year(spark, case, warehouse_dir, exclude=["Gamma Rep."])
    assert_same_rows(
        analytics.top_emitters(spark, warehouse_dir).select("country_name"),
        [("Alpha",), ("Beta",)],
    )
    assert_same_rows(
        analytics.sector_mix(spark, warehouse_dir), analytics.sector_mix(spark, case)
    )


def test_raw_tables_can_be_read_from_catalog(spark):
    session = spark.newSession()
    totals_sql = "VALUES (2020L, 'Alpha', 1.5D), (2021L, 'Alpha', double('nan')) AS t(year, country, emissions_mtco2)"
    session.sql(totals_sql).createTempView("national_totals")
    assert_same_rows(
        facts.build_yearly_totals(RawTables(session.table)), [("Alpha", 2020, 1.5)]
    )


def test_compare_countries_accepts_any_pair(spark, case):
    comparison_df = analytics.compare_countries(spark, case, ["Beta", "Alpha"])
    assert_same_rows(
        comparison_df,
        [
            (1989, "Beta", "Alpha", None, 8.0, None),
            (2020, "Beta", "Alpha", 0.0, 10.0, -10.0),
        ],
    )


def test_dimension_ids_are_stable_when_rows_are_added(spark, case, tables):
    new_rows = [
        make_emission_row("power", None, 1, source_type="grid"),
        make_emission_row("power", "grid", 1, iso3_country=None),
    ]
    before, after = Warehouse(spark), Warehouse(spark)
    star.publish_star_schema(RawTables.open(spark, case), before)
    star.publish_star_schema(
        RawTables.open(
            spark,
            tables(
                **INPUT_TABLES
                | {"sector_sources": new_rows + INPUT_TABLES["sector_sources"]}
            ),
        ),
        after,
    )
    for dimension in star.DIMENSION_IDS:
        rows_before = set(before.read(dimension).collect())
        rows_after = set(after.read(dimension).collect())
        assert rows_before < rows_after and len(rows_after) == len(rows_before) + 1
    assert all(
        "/emission_year=2020/" in file
        for file in after.read(star.EVENTS_TABLE).inputFiles()
    )
