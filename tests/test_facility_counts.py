"""Check that facility, operator and owner counts are exact and need few shuffles of the facility rows."""

import re
from datetime import datetime

import pytest

from airledger.cli import JOBS
from airledger.definitions import load_definition
from airledger.plans import facts, staging
from airledger.sources.tables import RawTables
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan


def report(sector, source_id, source_name=None, year=2020):
    base_row = {
        "iso3_country": "AAA",
        "subsector": "any",
        "gas": "co2",
        "start_time": datetime(year, 1, 1),
    }
    return base_row | {
        "sector": sector,
        "source_id": source_id,
        "source_name": source_name,
        "emissions_quantity": 2.0,
    }


def make_ownership_row(source_id, owner, kind=None):
    return {
        "sector": "power",
        "source_id": source_id,
        "parent_name": owner,
        "parent_entity_type": kind,
    }


@pytest.mark.parametrize("owners_of_last", [1, 1_500])
@pytest.mark.parametrize("job", ["stg_power", "fct_country_year"])
def test_counts_match_sql_with_nulls_duplicates_and_shared_ids(
    spark, tables, job, owners_of_last
):
    # Synthetic data: facilities in 2021 have no ID or name, and 2022 has no facilities.
    years = (2020, 2021, 2022)
    sectors = ("power", "transportation", "waste")
    reports = [
        report(sector, source_id)
        for sector in sectors
        for source_id in (None, 1, 2, 3, 4)
    ]
    reports += [
        report("transportation", source_id, name)
        for source_id in (None, 1, 5)
        for name in ("Hub", "")
    ]
    reports += [report(sector, None, year=2021) for sector in sectors]
    ownership_rows = [
        make_ownership_row(1, "P", "state"),
        make_ownership_row(1, "P"),
        make_ownership_row(1, None),
        make_ownership_row(2, None),
        make_ownership_row(None, "Q"),
        make_ownership_row(4, "P"),
    ]
    inventory_row = {
        "iso3_country": "AAA",
        "sector": "power",
        "subsector": "any",
        "gas": "co2",
        "emissions_quantity": 1.0,
    }
    data_dir = tables(
        national_totals=[(year, "Alpha", 1.0) for year in years],
        indicator_context=[
            {"country": "Alpha", "iso3_code": "AAA", "year": year} for year in years
        ],
        sector_country=[
            inventory_row | {"start_time": datetime(year, 1, 1)} for year in years
        ],
        sector_sources=reports * 2,
        sector_ownership=ownership_rows * 2
        + [make_ownership_row(4, f"Owner {i}") for i in range(owners_of_last)],
    )
    assert (
        assert_matches_sql(
            JOBS[job](spark, data_dir), load_definition(f"plans.{job}"), data_dir
        )
        == 3
    )


@pytest.mark.parametrize(
    "model",
    [
        pytest.param(
            lambda raw: staging.power(raw).select("facility_count", "owner_count"),
            id="power",
        ),
        pytest.param(facts.country_year, id="country_year"),
    ],
)
def test_plan_has_single_ownership_join_and_no_expand(
    spark, sample_dir, configure, model
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(model(RawTables.open(spark, sample_dir)))
    assert len(re.findall(r"Join \[[^\]]*\b(?:source_id|owners_of)#", plan)) == 1
    assert "Expand" not in plan


@pytest.mark.parametrize("owners", [3, 1_500])
def test_ownership_join_does_not_fan_out_same_id_in_other_sectors(
    spark, tables, owners
):
    raw = RawTables.open(
        spark,
        tables(
            sector_ownership=[
                make_ownership_row(1, f"Owner {i}") for i in range(owners)
            ]
        ),
    )
    facilities_df = spark.sql(
        "VALUES ('AAA', 2020, 'power', 1L, NULL), ('AAA', 2020, 'transportation', 1L, 'Hub')"
        " AS t(iso3, emission_year, sector, facility, name)"
    )
    counts_df = facts._with_owner_names(facilities_df, raw).groupBy("sector").count()
    assert_same_rows(counts_df, [("power", owners), ("transportation", 1)])
