"""Test jobs on synthetic data against hand-computed results, covering ties, year gaps, zeros and constant series."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import nan, sqrt

import pytest

from airledger.cli import JOBS
from tests import builders
from tests.comparison import assert_same_rows

HIGH, LOW = "High income", "Low income"
Y2020 = datetime(2020, 1, 1)
EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 1)


def make_country_tables(*records):
    """Build tables from (name, year, total, CO2 per capita, GDP, population, renewables, income, region) tuples."""
    return {
        "national_totals": [(year, name, total) for name, year, total, *_ in records],
        "indicator_emissions": [
            (
                name,
                name * 2,
                name * 3,
                region,
                income,
                year,
                per_capita,
                per_capita,
                None,
                None,
            )
            for name, year, _, per_capita, _, _, _, income, region in records
        ],
        "indicator_context": [
            (
                name,
                name * 2,
                name * 3,
                region,
                income,
                year,
                gdp,
                population,
                None,
                renewables,
            )
            for name, year, _, _, gdp, population, renewables, income, region in records
        ],
    }


def make_emission_row(
    tonnes, sector="power", code="AAA", year=2020, month=1, **overrides
):
    period = {
        "start_time": datetime(year, month, 1),
        "end_time": datetime(year, month, 28),
    }
    return (
        period
        | {
            "iso3_country": code,
            "sector": sector,
            "gas": "co2",
            "emissions_quantity": tonnes,
        }
        | overrides
    )


def make_facility_row(source_id, tonnes, *args, **overrides):
    return make_emission_row(tonnes, *args, source_id=source_id, **overrides)


def make_ownership_row(source_id, owner, share=None):
    return {
        "sector": "power",
        "source_id": source_id,
        "parent_name": owner,
        "overall_share_percent": share,
    }


def make_grid_row(year, month, *temps_k):
    return (
        "aa_1",
        datetime(year, month, 1),
        [0.0, 60.0][: len(temps_k)],
        [0.25],
        [[temp_k] for temp_k in temps_k],
        None,
    )


def make_page_row(page_id, endpoint, *records):
    return page_id, endpoint, None, json.dumps([{}, records])


# A's total is constant, C's is zero, D has no context indicators, and no country has data for 2022.
COUNTRY_TABLES = make_country_tables(
    ("A", 2020, 4, 3, 4e12, 1e6, 10, HIGH, "North"),
    ("B", 2020, 4, 1, 2e12, 3e6, 20, LOW, "North"),
    ("C", 2020, 0, 2, 0, 0, 30, LOW, ""),
    ("A", 2021, 4, 5, 5e12, 1e6, 20, HIGH, "North"),
    ("B", 2021, 6, 3, 3e12, None, 20, LOW, "North"),
    ("A", 2023, 4, 9, 6e12, 1e6, 30, HIGH, "North"),
    ("B", 2023, 10, None, None, None, None, LOW, "North"),
)
COUNTRY_TABLES["national_totals"] += [(2020, "D", 9), (2020, "D", 1), (2021, "C", nan)]
COUNTRY_TABLES["sector_country"] = [
    make_emission_row(1e6),
    make_emission_row(1e6),
    make_emission_row(2e6, "transportation"),
    make_emission_row(4e5, "waste"),
    make_emission_row(1e6, year=2021),
    make_emission_row(1e6, "agriculture", "BBB"),
    make_emission_row(1e5, "waste", "BBB"),
    make_emission_row(3e6, "agriculture", "BBB", 2021),
    make_emission_row(7, "agriculture", "BBB", gas="ch4"),
    make_emission_row(1, "agriculture", "BBB", gas="co2e_100yr"),
    make_emission_row(1, "power", "CCC"),
    make_emission_row(2, "transportation", "CCC"),
    make_emission_row(5, "agriculture", "CCC"),
    make_emission_row(8, "power", "ccc "),
]
COUNTRY_TABLES["sector_sources"] = [
    make_facility_row(1, 1),
    make_facility_row(2, 1),
    make_facility_row(3, 1, "power", "BBB"),
    make_facility_row(4, 1, "waste"),
    make_facility_row(5, 1, "waste"),
    make_facility_row(6, 1, "waste", "BBB"),
]
COUNTRY_TABLES["sector_ownership"] = [
    make_ownership_row(1, "P"),
    make_ownership_row(1, "Q"),
    make_ownership_row(2, "Q"),
]

EXPECTED_COUNTRY_RESULTS = {
    "per_capita_rank_shift": [
        ("A", 2020, 3.0, 4.0, 1, 1, 0),
        ("B", 2020, 1.0, 4.0, 3, 1, -2),
        ("C", 2020, 2.0, 0.0, 2, 3, 1),
        ("A", 2021, 5.0, 4.0, 1, 2, 1),
        ("B", 2021, 3.0, 6.0, 2, 1, -1),
        ("A", 2023, 9.0, 4.0, 1, 1, 0),
    ],
    "low_income_renewables": [
        (2020, 1, "C", 30.0),
        (2020, 2, "B", 20.0),
        (2021, 1, "B", 20.0),
        (2023, 1, "B", None),
    ],
    "region_averages": [
        ("North", 2020, 2, 3e12, 2e6),
        ("", 2020, 1, 0.0, 0.0),
        ("North", 2021, 2, 4e12, 1e6),
        ("North", 2023, 2, 6e12, 1e6),
    ],
    "many_plants_low_renewables": [
        (2020, 1, "A", 2, 10.0, 1, 1),
        (2020, 2, "B", 1, 20.0, 2, 2),
    ],
    "missing_totals": [("C", 2020, "zero", 1), ("C", 2021, "missing", 1)],
    "emissions_trend": [
        ("A", 3, 2020, 2023, 4.0, 0.0, "flat"),
        ("B", 3, 2020, 2023, 20 / 3, 2.0, "up"),
        ("C", 1, 2020, 2020, 0.0, None, None),
        ("D", 1, 2020, 2020, 9.0, None, None),
    ],
    "renewables_gap": [
        (2020, 10.0, 25.0, -15.0, None),
        (2021, 20.0, 20.0, 0.0, 15.0),
        (2023, 30.0, None, None, None),
    ],
    "steepest_yoy": [(2021, 1, "A", 5.0, 3.0, 2.0), (2021, 2, "B", 3.0, 1.0, 2.0)],
    "yoy_anomalies": [("A", 2021, 2.0, "low", 2.0), ("B", 2021, 2.0, "low", 2.0)],
    "power_vs_renewables": [("A", 2, -1e5, -1.0), ("C", 1, None, None)],
    "decoupling_years": [("A", 2021, 1e12, 0.0)],
    "income_tier_per_capita": [
        (HIGH, 2020, 1, 3.0),
        (LOW, 2020, 2, 1.5),
        (HIGH, 2021, 1, 5.0),
        (LOW, 2021, 1, 3.0),
        (HIGH, 2023, 1, 9.0),
    ],
    "regional_outlier": [
        ("North", 2020, "A", 10.0, 15.0, -5.0),
        ("", 2020, "C", 30.0, 30.0, 0.0),
        ("North", 2021, "A", 20.0, 20.0, 0.0),
        ("North", 2023, "A", 30.0, 30.0, 0.0),
    ],
    "transport_vs_power": [
        ("North", 2020, 1, 50.0, 50.0, "power"),
        ("", 2020, 1, None, None, "transportation"),
    ],
    "agriculture_by_income": [(LOW, 2020, 1, 25.0, 0.0), (LOW, 2021, 1, 50.0, 1.0)],
    "carbon_intensity": [
        ("A", 2020, 1.0, 2),
        ("B", 2020, 2.0, 1),
        ("A", 2021, 0.8, 2),
        ("B", 2021, 2.0, 1),
        ("A", 2023, 2 / 3, 1),
    ],
    "populous_low_emitters": [("B", 2020, 1.0, 3e6, 4.0, 2.0, 2e6)],
    "owners_vs_renewables": [(2020, 2, 1.0, -1.0)],
    "sector_mix": [
        ("A", 2020, "power", 2e6, 50.0),
        ("A", 2020, "transportation", 2e6, 50.0),
        ("A", 2020, "waste", 4e5, 10.0),
        ("B", 2020, "agriculture", 1e6, 25.0),
        ("B", 2020, "waste", 1e5, 2.5),
        ("C", 2020, "power", 1.0, None),
        ("C", 2020, "transportation", 2.0, None),
        ("C", 2020, "agriculture", 5.0, None),
        ("A", 2021, "power", 1e6, 25.0),
        ("B", 2021, "agriculture", 3e6, 50.0),
    ],
    "dominant_sector": [
        ("A", 2020, "power", 2e6, HIGH, "North"),
        ("B", 2020, "agriculture", 1e6, LOW, "North"),
        ("C", 2020, "agriculture", 5.0, LOW, ""),
        ("A", 2021, "power", 1e6, HIGH, "North"),
        ("B", 2021, "agriculture", 3e6, LOW, "North"),
    ],
    "waste_per_facility": [
        ("A", 2020, 4e5, 2, 2e5, 1.0),
        ("B", 2020, 1e5, 1, 1e5, 1.0),
    ],
    "gdp_correlation": [(2020, 3, sqrt(3) / 2), (2021, 2, -1.0), (2023, 1, None)],
    "renewables_significance": [
        (2020, 3, -0.5, -1 / sqrt(3)),
        (2021, 2, None, None),
        (2023, 1, None, None),
    ],
    "peer_z_scores": [
        ("B", 2020, LOW, 1.0, -sqrt(0.5), False),
        ("C", 2020, LOW, 2.0, sqrt(0.5), False),
        ("B", 2021, LOW, 3.0, None, False),
        ("A", 2020, HIGH, 3.0, None, False),
        ("A", 2021, HIGH, 5.0, None, False),
        ("A", 2023, HIGH, 9.0, None, False),
    ],
    "agriculture_by_gas": [
        ("BBB", 2020, 1e6, 7.0, None, 1),
        ("CCC", 2020, 5.0, None, None, 0),
        ("BBB", 2021, 3e6, None, None, 0),
    ],
    "sector_reconciliation": [
        ("A", 2020, 3, 4.4e6, 4e6, 4e5, 1.1, False),
        ("B", 2020, 2, 1.1e6, 4e6, -2.9e6, 0.275, True),
        ("C", 2020, 3, 8.0, 0.0, 8.0, None, True),
        ("D", 2020, 0, None, 9e6, None, None, None),
        ("A", 2021, 1, 1e6, 4e6, -3e6, 0.25, True),
        ("B", 2021, 1, 3e6, 6e6, -3e6, 0.5, True),
        ("A", 2023, 0, None, 4e6, None, None, None),
        ("B", 2023, 0, None, 1e7, None, None, None),
    ],
    "linear_forecast": [
        *(("A", 2023 + horizon, horizon, 4.0, 3) for horizon in range(1, 6)),
        *(
            ("B", 2023 + horizon, horizon, 10.0 + 2 * horizon, 3)
            for horizon in range(1, 6)
        ),
    ],
    "dashboard_heat_map": [
        ("A", "AAA", "North", 2020, 3.0, 1.5, 2.0),
        ("B", "BBB", "North", 2020, 1.0, 1.5, 2 / 3),
        ("C", "CCC", "", 2020, 2.0, 1.5, 4 / 3),
        ("A", "AAA", "North", 2021, 5.0, 5.0, 1.0),
        ("B", "BBB", "North", 2021, 3.0, 5.0, 0.6),
        ("A", "AAA", "North", 2023, 9.0, 9.0, 1.0),
    ],
    "dashboard_trend_lines": [
        *(("industrial", year, 1, 4.0, 4.0) for year in (2020, 2021, 2023)),
        ("developing", 2020, 2, 4.0, 4 / 3),
        ("developing", 2021, 1, 6.0, None),
        ("developing", 2023, 1, 10.0, None),
    ],
    "source_discrepancy": [
        ("A", 3, 7 / 3, 5.0, 17 / 12),
        ("B", 2, 3.0, 3.0, 0.4),
        ("C", 1, 2.0, 2.0, None),
    ],
    "unknown_country_codes": [("ccc ", 1, 8.0, "CCC")],
    "fact_fan_out": [
        ("AAA", 2020, 1, 1, 0, 2, 1, 1, 0, 2.0),
        ("BBB", 2020, 1, 1, 3, 0, 0, 1, 0, 3.0),
    ],
    "model_chain": [("BBB", "agriculture", None, 2020, "ch4", 7.0, None)],
    "check_unique": [
        ("national_totals", "D", 2020, None, None, None, None, None, None, 2)
    ],
}

REGRESSION_POINTS = [(2020, 0, 0, 0), (2021, 0, 1, 1), (2022, 1, 0, 1), (2023, 1, 1, 0)]
CONFIDENCE_PATH = "sectors/power/a_emissions_sources_confidence.csv"
CONFIDENCE_LINES = [
    (CONFIDENCE_PATH, 1, "Source ID,capacity,modified_date,runs"),
    (CONFIDENCE_PATH, 2, "1,low,,7"),
    (CONFIDENCE_PATH, 3, "2,3"),
]

CASES = {
    job: (COUNTRY_TABLES, expected)
    for job, expected in EXPECTED_COUNTRY_RESULTS.items()
} | {
    "emissions_regression": (
        make_country_tables(
            *(
                ("A", year, 1 + 2 * x + 3 * y - 6 * z, 0, y, x, z, LOW, "")
                for year, x, y, z in REGRESSION_POINTS
            )
        ),
        [
            ("intercept", 1.0, None, None, 1.0, 4),
            ("population", 2.0, 2 / 7, 3, 1.0, 4),
            ("gdp_usd", 3.0, 3 / 7, 2, 1.0, 4),
            ("renewable_pct", -6.0, -6 / 7, 1, 1.0, 4),
        ],
    ),
    "forecast_backtest": (
        {
            "national_totals": [
                (0, "A", 1),
                (2, "A", 3),
                (3, "A", 3),
                (7, "A", 11),
                (2, "B", 1),
                (7, "B", 1),
            ]
        },
        [("A", 2, 2, 2, -1.0, 2.0)],
    ),
    "greenhouse_gas_mix": (
        {
            "indicator_emissions": [
                ("A", "", "AAA", None, "", 2020, 6, 0, 1, 1),
                ("B", "", "BBB", "North", "", 2020, 2, 0, 4, 2),
                ("C", "", "CCC", "", "", 2020, 0, 0, 0, 0),
                ("World", "", "WLD", "Aggregates", "", 2020, 9, 0, 9, 9),
            ]
        },
        [
            ("A", 2020, 8.0, 25.0, 1, 1),
            ("B", 2020, 8.0, 75.0, 1, 2),
            ("C", 2020, 0.0, None, 3, 3),
        ],
    ),
    "to_co2e": (
        {
            "sector_country": [
                make_emission_row(2, emissions_quantity_units=" KT"),
                make_emission_row(1, gas="ch4"),
                make_emission_row(-1, gas="n2o"),
                make_emission_row(5, gas="co2e_100yr"),
                make_emission_row(5, "waste", emissions_quantity_units="bags"),
            ]
        },
        [("AAA", "power", 2020, 1763.0, 3, 1), ("AAA", "waste", 2020, None, 0, 1)],
    ),
    "resolve_countries": (
        {
            "national_totals": [
                (1, " ÉA", 1),
                (1, " ÉA", None),
                (1, "Ea", 1),
                (1, "B", 1),
                (1, None, 1),
            ],
            "country_aliases": [
                ("éa", "AAA"),
                ("Éa ", "AAA"),
                ("b", "BBB"),
                ("b", "bbb"),
                ("ea", None),
            ],
        },
        [
            (" ÉA", "AAA", "matched", 1, 2),
            ("Ea", None, "unmatched", 0, 1),
            ("B", None, "ambiguous", 2, 1),
        ],
    ),
    "weather_country_month": (
        {
            "weather_grids": [
                make_grid_row(2020, 1, 280.0, 250.0),
                make_grid_row(2021, 1, 274.0, nan),
            ]
        },
        [
            ("aa", date(2020, 1, 1), 2, 270.0, None, -2.0),
            ("aa", date(2021, 1, 1), 2, 274.0, None, 2.0),
        ],
    ),
    "weather_adjusted": (
        make_country_tables(
            *(
                ("A", 2020 + n, total, 0, 0, 0, 0, LOW, "")
                for n, total in enumerate([10, 9, 6, 1])
            )
        )
        | {
            "weather_grids": [
                make_grid_row(2020 + n // 12, 1 + n % 12, 280.0 + n // 12)
                for n in range(47)
            ]
        },
        [
            ("A", 2020, 10.0, 280.0, -2.0, 8.0),
            ("A", 2021, 9.0, 281.0, -2.0, 9.0),
            ("A", 2022, 6.0, 282.0, -2.0, 8.0),
        ],
    ),
    "weather_file_report": (
        {
            "weather_grids": [
                make_grid_row(2020, 1, 280.0, nan),
                make_grid_row(2020, 1, 280.0, nan),
                make_grid_row(2020, 4, 280.0),
            ]
        },
        [("aa_1", Y2020, datetime(2020, 4, 1), 2, 1, 2, 3, 1, 3)],
    ),
    "power_weather_sensitivity": (
        {
            "weather_grids": [
                make_grid_row(2020, 1, 270.0),
                make_grid_row(2020, 2, 280.0),
            ],
            "sector_sources": [
                *(
                    make_facility_row(1, tonnes, month=month, lat=-0.125, lon=0.125)
                    for month, tonnes in [(1, 50), (2, 30), (3, 9)]
                ),
                make_facility_row(2, 5, lat=0.1, lon=0.3),
                make_facility_row(3, 5, lat=0.125, lon=0.25),
            ],
        },
        [(1, 2, 275.0, -2.0, -1.0), (2, 1, 270.0, None, None)],
    ),
    "seasonal_profile": (
        {
            "sector_sources": [
                make_facility_row(1, 1),
                make_facility_row(1, 3, year=2021),
                make_facility_row(1, 8, month=2),
                make_facility_row(1, 99, end_time=LATE),
            ]
        },
        [
            ("AAA", "power", "co2", 1, 2, 2.0, 0.5),
            ("AAA", "power", "co2", 2, 1, 8.0, 2.0),
        ],
    ),
    "top_facilities": (
        {
            "sector_sources": [
                make_facility_row(20, 5),
                make_facility_row(20, 5),
                *(make_facility_row(source_id, 1) for source_id in range(1, 11)),
            ]
        },
        [
            ("AAA", "power", 2020, 1, 20, 10.0, 50.0),
            *(
                ("AAA", "power", 2020, source_id + 1, source_id, 1.0, 5.0)
                for source_id in range(1, 10)
            ),
        ],
    ),
    "owner_attributed_emissions": (
        {
            "sector_sources": [
                make_facility_row(1, 100),
                make_facility_row(2, 10, "power", "BBB"),
                make_facility_row(3, 7),
            ],
            "sector_ownership": [
                make_ownership_row(1, "P", 30),
                make_ownership_row(1, "P", 60),
                make_ownership_row(2, "P", 50),
                make_ownership_row(2, "Q", nan),
            ],
        },
        [("P", "co2", 2020, 65.0, 2, 2)],
    ),
    "owner_groups": (
        {
            "sector_ownership": [
                make_ownership_row(1, "R"),
                make_ownership_row(1, "Q"),
                make_ownership_row(2, "Q"),
                make_ownership_row(2, "P"),
                make_ownership_row(3, "p"),
            ]
        },
        [("P", "P", 3, 2), ("Q", "P", 3, 2), ("R", "P", 3, 2), ("p", "p", 1, 1)],
    ),
    "facility_coverage": (
        {
            "sector_country": [
                make_emission_row(10, subsector="grid"),
                make_emission_row(4, subsector="heat"),
            ],
            "sector_sources": [
                *[make_facility_row(1, 7.5, subsector="grid")] * 2,
                make_facility_row(2, 1, subsector="x"),
            ],
        },
        [
            ("AAA", "power", "grid", "co2", 2020, 10.0, 15.0, 1, 1.5),
            ("AAA", "power", "heat", "co2", 2020, 4.0, None, 0, None),
            ("AAA", "power", "x", "co2", 2020, None, 1.0, 1, None),
        ],
    ),
    "emissions_by_confidence": (
        {
            "sector_sources": [
                make_facility_row(1, 2),
                make_facility_row(1, 3),
                make_facility_row(2, 7),
            ],
            "sector_confidence": [
                (source_id, "power", Y2020, rating, "")
                for source_id, rating in [(1, "high"), (1, " LOW"), (2, "?")]
            ],
        },
        [
            ("power", "co2", 2020, "low", 2, 1, 5.0),
            ("power", "co2", 2020, "unrated", 1, 1, 7.0),
        ],
    ),
    "revision_impact": (
        {
            "sector_sources": [
                make_facility_row(1, 10, modified_date=EARLY),
                make_facility_row(1, 16, modified_date=LATE),
                make_facility_row(1, 16, modified_date=LATE),
                make_facility_row(2, 5, modified_date=EARLY),
                make_facility_row(2, 4, modified_date=LATE),
                make_facility_row(3, 5, modified_date=LATE),
            ]
        },
        [("power", "co2", 2020, 3, 1, 1, 20.0, 5.0, 25.0)],
    ),
    "sensor_outages": (
        {
            "sensor_readings": [
                {"sensor_id": sensor_id, "event_time": datetime(2024, 3, 10, hour)}
                for sensor_id, hour in [(1, 0), (1, 1), (1, 4), (2, 0), (2, 0), (3, 3)]
            ]
        },
        [
            (1, datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4), False, 180.0),
            (2, datetime(2024, 3, 10, 0), datetime(2024, 3, 10, 4), True, 240.0),
        ],
    ),
    "lineage_audit": (
        {
            "sector_country": [
                make_emission_row(1, _source_file="a", modified_date=LATE),
                *[make_emission_row(2, _source_file="b")] * 2,
            ]
        },
        [
            ("AAA", "power", 2020, "a", 1, 1.0, LATE, 2),
            ("AAA", "power", 2020, "b", 2, 4.0, None, 2),
        ],
    ),
    "star_schema": (
        COUNTRY_TABLES
        | {
            "sector_sources": [
                make_facility_row(1, 2),
                make_facility_row(2, 3, year=2024),
                make_facility_row(3, 4, "power", None),
                make_facility_row(4, None),
            ]
        },
        [
            ("AAA", "A", "North", "power", None, None, "co2", 2, 5.0, Y2020, EARLY),
            (None, None, None, "power", None, None, "co2", 1, 4.0, Y2020, Y2020),
        ],
    ),
    "schema_drift": (
        {
            "landing_lines": [
                *CONFIDENCE_LINES,
                (CONFIDENCE_PATH, 4, "x"),
                (CONFIDENCE_PATH, 5, "x,,,,"),
            ]
        },
        [
            (CONFIDENCE_PATH, "runs", "added", None),
            (CONFIDENCE_PATH, "start_time", "missing", None),
            (CONFIDENCE_PATH, "source_id", "retyped", 1),
        ],
    ),
    "infer_column_types": (
        {"landing_lines": CONFIDENCE_LINES},
        [
            ("ct_power_confidence", "source_id", "bigint", True, 1, 2),
            ("ct_power_confidence", "capacity", "string", True, 1, 2),
            ("ct_power_confidence", "modified_date", "timestamp", True, 1, 0),
            ("ct_power_confidence", "runs", "bigint", False, 1, 1),
        ],
    ),
    "country_lookup": (
        {
            "indicator_pages": [
                make_page_row(
                    2,
                    "country",
                    {"name": "A", "id": "OLD"},
                    {"name": "A", "id": "AAA"},
                    {"id": "BBB"},
                ),
                make_page_row(1, "country", {"name": "A", "iso2Code": "AA"}),
            ]
        },
        [("A", "", "AAA", "", "", 3)],
    ),
    "load_indicator_emissions": (
        {
            "indicator_pages": [
                make_page_row(
                    n,
                    "indicator",
                    {
                        "indicator": {"id": code},
                        "country": {"value": "A"},
                        "date": year,
                        "value": n,
                    },
                )
                for n, code, year in [
                    (1, "EN.GHG.CH4.MT.CE.AR5", "1990"),
                    (2, "EN.GHG.CH4.MT.CE.AR5", "1989"),
                ]
            ]
        },
        [("A", None, None, None, None, 1990, None, None, 1.0, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since query planning dominates the runtime on such small inputs."""
    input_dirs = {
        job: builders.write_tables(tmp_path_factory.mktemp(job), **tables)
        for job, (tables, _) in CASES.items()
    }
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(
            lambda job=job: JOBS[job](spark.newSession(), input_dirs[job]).collect()
        )
        for job in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_results(results, job):
    assert_same_rows(results[job].result(), CASES[job][1])


def test_quality_report_allows_five_percent_nulls_but_fails_on_negative_value(
    spark, tables
):
    input_dir = tables(
        national_totals=[(2020, "A", 1)] * 19 + [(2020, "A", nan)],
        sector_country=[make_emission_row(-1)],
    )
    report = {
        row[:2]: row[2:] for row in JOBS["quality_report"](spark, input_dir).collect()
    }
    assert report["national_totals", "emissions_mtco2"] == (20, 1, 0, 0.05, True)
    assert report["sector_country", "emissions_quantity"] == (1, 0, 1, 0.0, False)
    assert report["sector_sources", "activity"] == (0, 0, 0, None, True)


def test_model_validation_fails_on_null_or_duplicate_key(spark, tables):
    model_results = {
        row[0]: row[1:]
        for row in JOBS["build_and_test_models"](
            spark, tables(**COUNTRY_TABLES)
        ).collect()
    }
    assert model_results["stg_national_totals"] == ("view", 9, 0, 1, False)
    assert model_results["stg_waste"] == ("view", 2, 2, 0, False)
    assert model_results["stg_buildings"] == ("view", 0, 0, 0, True)
    assert model_results["fct_emissions_by_country"] == ("table", 12, 0, 3, False)
    assert model_results["fct_country_year"] == ("table", 8, 0, 0, True)


def test_harmonize_emissions_keeps_latest_values_and_records_rejection_reasons(
    spark, tables, warehouse
):
    input_dir = tables(
        national_totals=[
            (2020, "Alpha", 1),
            (2020, "ALPHA", 2),
            (2020, "Nowhere", 3),
            (None, "Alpha", 4),
        ],
        country_aliases=[("alpha", "aaa")],
        indicator_emissions=[("Alpha", "", "AAA", None, "", 2020, 5, 0, 6, nan)],
        sector_country=[
            make_emission_row(9, gas="ch4", modified_date=EARLY),
            make_emission_row(
                2,
                code=" aaa",
                gas="ch4",
                emissions_quantity_units="kt",
                modified_date=LATE,
                _source_file="new",
            ),
            make_emission_row(7, "waste", modified_date=EARLY),
            make_emission_row(
                7,
                "waste",
                modified_date=LATE,
                emissions_quantity_units="bags",
                _source_file="odd",
            ),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            JOBS["harmonize_emissions"](spark, input_dir, warehouse.folder.location),
            [
                ("national_totals", "AAA", 2020, "total", "co2", 1, 2e6),
                ("indicator_emissions", "AAA", 2020, "total", "co2", 1, 5e6),
                ("indicator_emissions", "AAA", 2020, "total", "ch4", 1, 6e6),
                ("sector_country", "AAA", 2020, "power", "ch4", 1, 56_000.0),
            ],
        )
    assert {row.origin for row in warehouse.read("harmonized_emissions").collect()} == {
        "ALPHA",
        "Alpha",
        "new",
    }
    assert_same_rows(
        warehouse.read("harmonized_emissions_set_aside").select("origin", "reason"),
        [
            ("Nowhere", "no_code"),
            ("Alpha", "no_year"),
            ("Alpha", "no_value"),
            ("odd", "no_value"),
        ],
    )
