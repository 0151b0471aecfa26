"""Tests for seasonality, turnover, ownership and weather analytics, using datasets small enough to verify by hand."""

from datetime import date, datetime

import pytest

from airledger.analytics import jobs
from tests.comparison import assert_same_rows


def report(source_id, tonnes, year=2020, month=1, **overrides):
    period = {
        "start_time": datetime(year, month, 1),
        "end_time": datetime(year, month, 28),
    }
    dimensions = {
        "iso3_country": "AAA",
        "sector": "power",
        "gas": "co2",
        "source_id": source_id,
    }
    return period | dimensions | {"emissions_quantity": tonnes} | overrides


def add_duplicate_and_stale_reports(reports):
    """Return each report plus a duplicate and a stale version with a different quantity, which jobs must ignore."""
    current_reports = [row | {"modified_date": datetime(2025, 1, 1)} for row in reports]
    return current_reports * 2 + [
        row | {"modified_date": datetime(2024, 1, 1), "emissions_quantity": 999}
        for row in reports
    ]


def make_monthly_weather_rows(year, temperatures_k, precipitation):
    longitudes = [i / 4 for i in range(len(temperatures_k))]
    return [
        (
            "aa",
            datetime(year, month, 1),
            [50.0],
            longitudes,
            [temperatures_k],
            [[precipitation]],
        )
        for month in range(1, 13)
    ]


def test_monthly_inventory_allocates_by_facility_reports_with_calendar_fallback(
    spark, tables
):
    base_row = {"iso3_country": "AAA", "sector": "power", "gas": "co2"}
    kilotonne_row = base_row | {"emissions_quantity_units": "kt"}
    input_dir = tables(
        sector_country=add_duplicate_and_stale_reports(
            [
                base_row
                | {"start_time": datetime(2019, 1, 1), "emissions_quantity": 780.0},
                kilotonne_row
                | {"start_time": datetime(2020, 1, 1), "emissions_quantity": 366.0},
            ]
        ),
        sector_sources=add_duplicate_and_stale_reports(
            [
                *(report(1, month, 2019, month) for month in range(1, 13)),
                report(1, 5, 2020),
            ]
        ),
    )
    inventory_by_month = {
        row.month_start: (row.emission_tonnes, row.basis)
        for row in jobs.monthly_inventory(spark, input_dir).collect()
    }
    assert len(inventory_by_month) == 24
    assert inventory_by_month[date(2019, 3, 1)] == (30.0, "facilities")
    assert inventory_by_month[date(2020, 2, 1)] == (29_000.0, "calendar")


def test_turnover_does_not_attribute_new_facility_emissions_to_existing_facilities(
    spark, tables
):
    reports = [
        report(1, 10),
        report(1, 8, 2021),
        report(2, 5),
        report(3, 50, 2021),
        report(1, 7, 2023),
    ]
    turnover_df = jobs.facility_turnover(
        spark, tables(sector_sources=add_duplicate_and_stale_reports(reports))
    )
    assert_same_rows(turnover_df, [("AAA", "power", 2021, 1, 1, 50.0, 5.0, -2.0, 43.0)])


def test_facility_intensity_is_compared_within_peer_group(spark, tables):
    def make_plant_report(source_id, tonnes, fuel):
        return report(
            source_id,
            tonnes,
            subsector="grid",
            source_type=fuel,
            activity=10,
            activity_units="MWh",
        )

    reports = [
        make_plant_report(1, 4, "gas"),
        make_plant_report(2, 4, "gas"),
        make_plant_report(3, 10, "gas"),
        make_plant_report(4, 30, "coal"),
    ]
    result_df = jobs.facility_intensity(
        spark, tables(sector_sources=add_duplicate_and_stale_reports(reports))
    )
    assert_same_rows(
        result_df.select("source_id", "intensity", "peer_intensity", "excess_tonnes"),
        [(3, 1.0, 0.6, 4.0)],
    )


def test_owner_concentration_weights_emissions_by_ownership_share(spark, tables):
    ownership_shares = [
        (1, "Big", 100),
        (2, "Big", 50),
        (2, "Small", 50),
        (2, "Small", 50),
        (2, "Silent", 0),
    ]
    input_dir = tables(
        sector_sources=add_duplicate_and_stale_reports([report(1, 60), report(2, 40)]),
        sector_ownership=[
            {
                "sector": "power",
                "source_id": source_id,
                "parent_name": owner,
                "overall_share_percent": share,
            }
            for source_id, owner, share in ownership_shares
        ],
    )
    assert_same_rows(
        jobs.owner_concentration(spark, input_dir),
        [("AAA", "power", 2020, 2, 100.0, 80.0, 6800.0)],
    )


def test_degree_days_from_cold_and_warm_grid_cells_do_not_cancel_out(spark, tables):
    grids = (
        make_monthly_weather_rows(2021, [281.15, 301.15], 0.0)
        + make_monthly_weather_rows(2022, [281.15], 0.0)[:11]
    )
    assert_same_rows(
        jobs.degree_days(spark, tables(weather_grids=grids)),
        [("aa", 2021, 1825.0, 1825.0)],
    )


def test_rainfall_effect_is_isolated_from_linear_renewables_trend(spark, tables):
    rainfall_by_year = {2018: 2, 2019: 3, 2020: 1, 2021: 4}
    country_years = [
        {"country": "Alpha", "iso2_code": "AA", "iso3_code": "AAA", "year": year}
        for year in rainfall_by_year
    ]
    input_dir = tables(
        national_totals=[(year, "Alpha", 1.0) for year in rainfall_by_year],
        indicator_emissions=country_years,
        indicator_context=[
            row
            | {
                "renewable_pct": 5 * (row["year"] - 2010)
                + 2 * rainfall_by_year[row["year"]]
            }
            for row in country_years
        ],
        weather_grids=[
            grid
            for year, mm in rainfall_by_year.items()
            for grid in make_monthly_weather_rows(year, [280.0], mm / 1000)
        ],
    )
    assert tuple(
        jobs.renewables_vs_rainfall(spark, input_dir).first()
    ) == pytest.approx(("Alpha", 3, 2.0, 1.0))
