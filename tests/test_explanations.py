"""Check that attribution and validation detect known effects injected into synthetic country data."""

from datetime import datetime
from math import log10, nan
from random import Random

import numpy as np
import pytest

from airledger.analytics import jobs
from airledger.analytics.attribution import CAUSES
from tests import odd_data


def make_monthly_grid_rows(country_code, year, temperature_k):
    return [
        (
            f"{country_code}_a.nc",
            datetime(year, month, 1),
            [50.0],
            [0.0],
            [[temperature_k]],
            None,
        )
        for month in range(1, 13)
    ]


def test_attribution_identifies_each_injected_cause(spark, tables):
    years = range(2018, 2024)
    temp_anomalies = [0, 2, -1, 1, -2, 0]
    series_by_cause = {
        "activity": [(10 * 1.1**n, 1e9 * 1.1**n) for n in range(6)],
        "weather": [(10 - 0.5 * anomaly, 1e9) for anomaly in temp_anomalies],
        "policy": [
            (10 - n - 0.1 * anomaly, 1e9) for n, anomaly in enumerate(temp_anomalies)
        ],
        "unexplained": [(10 + n, None) for n in range(6)],
    }
    facts = [
        (name, year, *values)
        for name, series in series_by_cause.items()
        for year, values in zip(years, series)
    ]
    data_dir = tables(
        national_totals=[(year, name, total) for name, year, total, _ in facts],
        indicator_context=[
            {"country": name, "iso3_code": name, "year": year, "gdp_usd": gdp}
            for name, year, _, gdp in facts
        ],
        indicator_emissions=[
            {"country": name, "iso2_code": "AA", "year": year}
            for name, year, *_ in facts
        ],
        weather_grids=[
            grid
            for year, anomaly in zip(years, temp_anomalies)
            for grid in make_monthly_grid_rows("aa", year, 280.0 + anomaly)
        ],
    )
    changes = jobs.emission_change_attribution(spark, data_dir).collect()
    assert len(changes) == 20
    for change in changes:
        assert change.main_cause == change.country_name
        if change.country_name == "policy":
            assert change.policy_mtco2 == pytest.approx(-1)
            assert change.weather_mtco2 == pytest.approx(
                -0.1 * change.temperature_change_k
            )


def test_contributions_sum_to_total_change(spark, sample_dir):
    for change in jobs.emission_change_attribution(spark, sample_dir).collect():
        assert sum(change[f"{cause}_mtco2"] or 0 for cause in CAUSES) == pytest.approx(
            change.change_mtco2, abs=1e-9
        )


def test_validation_flags_under_reporting_but_not_cold_climate(spark, tables):
    rng, noon = Random(0), datetime(2024, 1, 5, 12)
    codes = [f"C{i}" for i in range(30)]
    true_tonnes = {code: 10 ** rng.uniform(6, 10) for code in codes}
    temperatures = {code: rng.uniform(275, 285) for code in codes} | {"C1": 250.0}
    concentrations = {
        code: 400
        + 10 * log10(true_tonnes[code])
        - (temperatures[code] - 280)
        + rng.uniform(-1, 1)
        for code in codes
    }
    reported_tonnes = true_tonnes | {"C0": true_tonnes["C0"] / 100}

    def make_inventory_row(code, year, quantity, modified_date=None):
        base_row = {
            "iso3_country": code,
            "sector": "power",
            "gas": "co2",
            "start_time": datetime(year, 1, 1),
        }
        return base_row | {
            "emissions_quantity": quantity / 1000,
            "emissions_quantity_units": "kt",
            "modified_date": modified_date,
        }

    readings = [
        (i, i, code, "co2", concentrations[code], noon, noon)
        for i, code in enumerate(codes)
    ]
    invalid_readings = [
        (100, 0, "C0", "co2", -999.0, noon, noon),
        (101, 0, "C0", "co2", nan, noon, noon),
    ]
    extra_readings = [
        (102, 40, "NEW", "co2", 420.0, noon, noon),
        (103, 41, "C2", "no2", 20.0, noon, noon),
    ]
    data_dir = tables(
        sensor_readings=readings * 2 + invalid_readings + extra_readings,
        sector_country=[
            make_inventory_row(code, 2023, reported_tonnes[code], noon)
            for code in codes
        ]
        + [
            make_inventory_row("C3", 2023, 1e15),
            make_inventory_row("C3", 2022, 1),
            make_inventory_row("C3", 2025, 1),
        ],
        indicator_emissions=[
            {"country": code, "iso2_code": code, "iso3_code": code, "year": 2020}
            for code in codes
        ],
        weather_grids=[
            grid
            for code in codes
            for grid in make_monthly_grid_rows(code.lower(), 2024, temperatures[code])
        ],
    )
    actual = {
        (row.iso3_country, row.pollutant): row
        for row in jobs.atmospheric_validation(spark, data_dir).collect()
    }

    flagged = {
        key: row.verdict for key, row in actual.items() if row.verdict != "consistent"
    }
    assert flagged == {
        ("C0", "co2"): "above_inventory",
        ("NEW", "co2"): "no_inventory",
        ("C2", "no2"): "inconclusive",
    }
    features = np.array(
        [[1, log10(reported_tonnes[code]), temperatures[code]] for code in codes]
    )
    measured = np.array(list(concentrations.values()))
    dof = len(codes) - 4
    for idx, code in enumerate(codes):
        x_train = np.delete(features, idx, 0)
        y_train = np.delete(measured, idx)
        coefficients, (rss,), *_ = np.linalg.lstsq(x_train, y_train)
        expected = features[idx] @ coefficients
        variance = (
            rss
            / dof
            * (1 + features[idx] @ np.linalg.solve(x_train.T @ x_train, features[idx]))
        )
        t = (measured[idx] - expected) / np.sqrt(variance)
        z_score = (
            np.sign(t)
            * (8 * dof + 1)
            / (8 * dof + 3)
            * np.sqrt(dof * np.log1p(t * t / dof))
        )
        assert actual[code, "co2"].expected_concentration == pytest.approx(expected)
        assert actual[code, "co2"].z_score == pytest.approx(z_score)
    assert {
        (actual[code, "co2"].reading_count, actual[code, "co2"].inventory_year)
        for code in codes
    } == {(1, 2023)}


@pytest.mark.parametrize("count", [5, 6, 8])
def test_extreme_outlier_in_small_sample_is_never_marked_consistent(
    spark, tables, count
):
    rng = Random(count)
    noon = datetime(2024, 1, 5, 12)
    outliers = {"co2": [], "no2": [0], "pm25": [1, 3]}
    readings = [
        (
            pollutant,
            i,
            400_000.0 if i in outlier_indices else 400 + 3 * i + rng.uniform(-2, 2),
        )
        for pollutant, outlier_indices in outliers.items()
        for i in range(count)
    ]
    data_dir = tables(
        sensor_readings=[
            (key, key, f"C{n}", pollutant, level, noon, noon)
            for key, (pollutant, n, level) in enumerate(readings)
        ],
        sector_country=[
            {
                "iso3_country": f"C{i}",
                "gas": "co2",
                "start_time": noon,
                "emissions_quantity": 10.0 ** (4 + i),
            }
            for i in range(count)
        ],
    )
    rows = jobs.atmospheric_validation(spark, data_dir).collect()
    verdicts = {(row.pollutant, row.iso3_country): row.verdict for row in rows}
    assert {verdicts["co2", f"C{i}"] for i in range(count)} == {"consistent"}
    assert verdicts["no2", "C0"] == "above_inventory"
    assert (
        verdicts["pm25", "C1"] == verdicts["pm25", "C3"] == "inconclusive"
    ), "two outliers hide each other"


def test_validation_is_inconclusive_with_insufficient_data(spark, tmp_path, tables):
    verdicts = {
        row.verdict
        for row in jobs.atmospheric_validation(
            spark, odd_data.write(tmp_path)
        ).collect()
    }
    assert verdicts == {"inconclusive", "no_inventory"}
    assert jobs.atmospheric_validation(spark, tables()).isEmpty()
