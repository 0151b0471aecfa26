"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime

import pytest

from airledger.cli import JOBS
from airledger.ingest.national_totals import unpivot_totals
from airledger.ingest.sector_records import SectorFiles
from airledger.ingest.weather import country_cells
from airledger.plans import facts, staging
from airledger.sources.landing import TOTALS_FOLDER, LandingZone
from airledger.sources.tables import RawTables
from tests.comparison import get_physical_plan


def get_scans_by_table(df):
    """Return the pushed filters and read columns of each scan, keyed by table name."""
    pattern = r"Location: [^\n]*/(\w+)\.parquet\]\n(?:PushedFilters: ([^\n]*)\n)?ReadSchema: struct<([^\n]*)>"
    matches = re.findall(pattern, get_physical_plan(df, "formatted"))
    return {
        table: (filters, set(re.findall(r"(\w+):", schema)))
        for table, filters, schema in matches
    }


@pytest.mark.parametrize(
    "job",
    [
        "stg_power",
        "schema_drift",
        "country_lookup",
        "top_emitters",
        "renewables_gap",
        "steepest_yoy",
        "peer_z_scores",
        "emissions_regression",
        "power_weather_sensitivity",
        "emission_change_attribution",
        "top_facilities",
        "owner_attributed_emissions",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, sample_dir, job
):
    plan = get_physical_plan(JOBS[job](spark, sample_dir))
    assert not re.search(r"Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"Window [^\n]*\n[^\n]*Sort [^\n]*\n[^\n]*SinglePartition", plan
    )


def test_query_prunes_tables_and_columns_and_pushes_down_year_filter(spark, sample_dir):
    scans = get_scans_by_table(JOBS["top_emitters"](spark, sample_dir, year=2020))
    assert scans.keys() == {"national_totals", "indicator_context"}
    assert scans["indicator_context"][1] == {"country", "iso3_code", "region", "year"}
    assert all("EqualTo(year,2020)" in filters for filters, _ in scans.values())


def test_sector_and_gas_filters_are_pushed_down_to_facility_scan(spark, sample_dir):
    raw = RawTables.open(spark, sample_dir)
    filters, columns = get_scans_by_table(
        facts.country_year(raw, ["waste_facility_count"])
    )["sector_sources"]
    assert "EqualTo(sector,waste)" in filters and "EqualTo(gas,co2)" in filters
    assert columns == {"source_id", "iso3_country", "sector", "start_time", "gas"}


def test_grid_subset_pushes_down_year_filter_and_prunes_variables(spark, sample_dir):
    filters, columns = get_scans_by_table(
        JOBS["grid_subset"](spark, sample_dir, variables=["tp"], years=[2021])
    )["weather_grids"]
    assert (
        "GreaterThanOrEqual(time,2021-01-01" in filters
        and "LessThan(time,2022-01-01" in filters
    )
    assert "t2m" not in columns


def test_unpivot_totals_splits_each_line_once(spark, sample_dir):
    plan = get_physical_plan(
        unpivot_totals(LandingZone.open(spark, sample_dir).records(TOTALS_FOLDER)),
        "formatted",
    )
    assert (
        plan.count("split(") == 2
    ), "once for the headers and once for the other lines"


def test_paths_are_parsed_per_file_and_records_are_split_once(spark, sample_dir):
    plan = get_physical_plan(
        SectorFiles.read(LandingZone.open(spark, sample_dir)).records, "formatted"
    )
    assert "regexp_extract(" not in plan
    assert plan.count("split(") == 1


def test_fact_inputs_are_shuffled_once_before_explode(spark, sample_dir):
    plan = get_physical_plan(
        facts.build_emissions_by_country(
            staging.build_all_models(RawTables.open(spark, sample_dir))
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.rindex("Generate") < plan.index("Exchange")


def test_yearly_measures_are_aggregated_once_and_not_shuffled_after_join(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = facts.country_year(RawTables.open(spark, sample_dir))
    exchange_pattern = r"Exchange hashpartitioning\(iso3#\d+, emission_year#\d+, (?:sector#\d+, )?\d+\)"
    assert len(re.findall(exchange_pattern, get_physical_plan(df))) == 1
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput ([^\n]*)", get_physical_plan(df, "formatted")
    )
    assert sum("power_emission_tonnes#" in columns for columns in shuffle_inputs) == 1


def count_executed_scans(df, column):
    """Run the query so Spark can reuse exchanges, then count the scans that read the column in the final plan."""
    df.collect()
    final_plan = get_physical_plan(df).split("== Initial Plan ==")[0]
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", final_plan))


@pytest.mark.parametrize("model", [staging.power, facts.country_year])
def test_facility_rows_are_scanned_once(spark, sample_dir, configure, model):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = model(RawTables.open(spark, sample_dir))
    assert (
        count_executed_scans(df, "gas") == 2
    ), "the country inventory and the facilities"
    assert count_executed_scans(df, "parent_name") == 1


@pytest.mark.parametrize("by_year", [False, True])
def test_weather_arrays_are_scanned_once(spark, sample_dir, by_year):
    assert (
        count_executed_scans(
            country_cells(RawTables.open(spark, sample_dir)["weather_grids"], by_year),
            "t2m",
        )
        == 1
    )


def test_confidence_ratings_are_not_broadcast_even_when_files_are_small(spark, tables):
    facility = {"source_id": 1, "sector": "power", "start_time": datetime(2020, 1, 1)}
    input_dir = tables(
        sector_sources=[facility | {"gas": "co2", "emissions_quantity": 2.0}],
        sector_confidence=[
            facility | {"capacity": rating} for rating in ("high", "low")
        ],
    )
    result_df = JOBS["emissions_by_confidence"](spark, input_dir)
    assert result_df.collect() == [("power", "co2", 2020, "low", 1, 1, 2.0)]
    assert "Broadcast" not in get_physical_plan(result_df)
