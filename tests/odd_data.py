"""A small, deliberately corrupted synthetic dataset for the tests.

Values are sampled from short lists containing nulls, NaN, zeros and near-duplicate spellings, so that
ties, duplicate keys, constant series and single-row groups all occur.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from itertools import product
from math import nan
from pathlib import Path
from random import Random

from airledger.ingest.indicators import INDICATORS
from airledger.ingest.layout import SUFFIX_TO_KIND, EXPECTED_COLUMNS
from airledger.sources.schemas import FACILITY_SECTORS, SCHEMAS, SECTORS
from tests.builders import write_archive

# Two names share a code, and the last two sort differently by code point than by UTF-16 code unit.
COUNTRY_CODES = {
    "Alpha": "AAA",
    "alpha": "AAA",
    "Beta, Rep.": "BBB",
    "Île Gamma": "CCC",
    " Delta ": "DDD",
    "": "",
    "Zeta": None,
    "\uff21": "EEE",
    "\U0001d400": "FFF",
}
YEARS = range(2014, 2025)

# 02:30 on this date falls in the DST gap, so it does not exist in the test time zone.
DST_TRANSITION = datetime(2024, 3, 10, 2, 30)

_QUANTITIES = [None, nan, 0.0, -2.5, 1.0, 1.0, 7.25, 310.5, 5e5, 2.5e6, 1e7 + 0.125]
_NAMES = [None, "", "Hub", "Hub", "hub ", "Çà\nUnit 2", "North", "South", "x" * 3000]
_CHOICES = {
    "iso3_country": [*COUNTRY_CODES.values(), "AAA", "AAA", "BBB", "aaa", "ZZZ"],
    "subsector": [None, "", "grid", "grid", "grid", "heat"],
    "source_subsector": [None, "", "grid", "heat"],
    "gas": [None, "co2", "co2", "co2", "co2", "CO2", "ch4", "n2o", "co2e_100yr"],
    "start_time": [
        None,
        DST_TRANSITION,
        *(datetime(year, month, 1) for year in (2022, 2023, 2024) for month in (1, 7)),
    ],
    "created_date": [None, datetime(2023, 6, 1), datetime(2024, 1, 1)],
    "modified_date": [
        None,
        datetime(2024, 1, 1),
        datetime(2024, 1, 1),
        datetime(2025, 2, 1),
    ],
    "emissions_quantity_units": [None, "t", "Tonnes", " KT ", "Mt", "", "lb"],
    "source_id": [None, -1, 0, 2**63 - 1, *range(1, 16)],
    "source_name": _NAMES,
    "source_type": [None, "", "grid", "coal"],
    "activity_units": [None, "", "MWh", "MWh", "MWh"],
    "parent_name": [
        *_NAMES,
        *COUNTRY_CODES,
        *(f"Owner {index}" for index in range(25)),
    ],
    "parent_entity_type": [None, "state", "private"],
    "overall_share_percent": [None, nan, 0.0, 25.0, 100.0, 140.0],
    "lat": [None, nan, 50.0, 50.1, 50.124, 50.125, 1e300],
    "lon": [None, -0.126, -0.125, -0.0, 0.1],
    "region": [None, "", "North", "North", "North", "North ", "Aggregates"],
    "income_level": [
        None,
        "",
        "Low income",
        "Low income",
        "High income",
        "High income",
        "Upper middle income",
    ],
    "gdp_usd": [None, nan, 0.0, -1e9, 1e9, 2e9, 2e9, 3.5e9, 8e9, 4e12],
    "renewable_pct": [None, nan, 0.0, 0.1, 0.1, 12.5, 40.0, 99.0],
    "_source_file": ["a.csv", "b.csv", ""],
}

_VALID_CELLS = {
    "source_id": ["1", " 2 ", "+3", "007", "NA", "9223372036854775807"],
    "year": ["2020", "-1", ""],
    "time": [
        "2024-01-01",
        " 2023-07-01 00:00:00 ",
        "2024-03-10 02:30:00",
        "2024-02-29",
        "null",
    ],
    "number": ["1", "-2.5", " .5 ", "5.", "1e3", "0", "NaN", "#N/A N/A", ""],
    "iso3_country": ["AAA", "AAA", "BBB", "aaa", "None", " NA "],
    "gas": ["co2", "co2", "ch4", ""],
    "flag": ["true", "FALSE", ""],
    "count": ["1", "-40", "n/a"],
    "nothing": ["", "<NA>"],
    "text": [
        "Hub",
        "007",
        'The "Old" Tip, Unit 2',
        "two\nlines",
        'a\n\n"b"\n',
        "tab\there",
        "C:\\dir\\",
        "Ünï 名",
        " ",
        "",
    ],
}
_INVALID_CELLS = {
    "source_id": ["1.0", "x", "9223372036854775808", "1\n"],
    "time": [
        "2023-02-29",
        "2024",
        "2024-1-1",
        "2024-01-01T00:00:00",
        "2024-01-01 24:00:00",
    ],
    "number": ["1d", "inf", "12,5", "1e999", " NaN ", " "],
}
_NUMERIC_COLUMNS = (
    "emissions_quantity",
    "lat",
    "lon",
    "activity",
    "capacity",
    "overall_share_percent",
)


def write(folder: Path, seed: int = 0) -> str:
    """Write all input tables, storing the landing zone as an archive."""
    rng = Random(seed)
    return write_archive(
        folder,
        make_landed_files(rng),
        pages(rng),
        national_totals=_make_national_totals(rng),
        indicator_emissions=_make_indicators(rng, "indicator_emissions"),
        indicator_context=_make_indicators(rng, "indicator_context"),
        country_aliases=[
            (" ÎLE GAMMA", "CCC"),
            ("île gamma", "CCC"),
            ("Beta", "BBB"),
            ("alpha", "AAA"),
            ("Alpha", "aaa"),
            ("Zeta", None),
            (None, "DDD"),
            ("", "EEE"),
            ("Omega", ""),
        ],
        sector_country=_make_sector_rows(
            rng, "sector_country", [*SECTORS, "mining"], 500
        ),
        sector_sources=_make_sector_rows(
            rng, "sector_sources", [*FACILITY_SECTORS, "power", "buildings"], 2500
        ),
        sector_ownership=_make_sector_rows(
            rng, "sector_ownership", ["agriculture", "power", "transportation"], 70
        ),
        sector_confidence=[
            row
            | {
                "capacity": rng.choice(
                    [None, "low", " Very High ", "MEDIUM", "very low", "3.5"]
                )
            }
            for row in _make_sector_rows(
                rng, "sector_confidence", FACILITY_SECTORS, 150
            )
        ],
        weather_grids=_make_weather_grids(rng),
        sensor_readings=sensor_readings(rng) + _make_outage_readings(),
    )


def make_landed_files(rng: Random) -> dict[str, list[str]]:
    """Generate the records of each landing zone file, keyed by path."""
    files = {
        "totals/a.csv": [
            "Title,,",
            ',Alpha,"Beta, Rep.",, Delta ,Alpha,NA',
            "2023,1.5,,9,0,2,3,99",
            "2024.9, 4e1 ,-1,9,inf,1d",
            '2024,"1,204.5",NaN',
            "2022",
            "3e10,1,1",
            "-0.5,1",
            "Notes,1,1",
            '"two\nlines",1',
        ],
        "totals/old/b.txt": ["1999,1", "Year,Île Gamma", "2024,7"],
        "totals/title_only.csv": ["Title"],
        "sectors/power/empty_country_emissions.csv": ["iso3_country,only_here"],
        "sectors/power/a b+%[1]_v5_6_0_country_v5_6_0_emissions.csv": ["gas", "co2"],
        "sectors/waste/twice_emissions_sources.csv": [
            "source_id,Source ID,lat",
            "x,1,2",
            "1,x,y",
            "1,2,3,4",
        ],
        "sectors/buildings/only_emissions_sources_confidence.csv": ["source_id", "x"],
        "sectors/power/x_country_emissions_v9.csv": ["gas", "co2"],
        "sectors/power/old/x_country_emissions.csv": ["gas", "co2"],
        "sectors/Power/y_country_emissions.csv": ["gas", "co2"],
        "readme.txt": ["Read me"],
    }
    for sector, (suffix, kind), file_index in product(
        ("agriculture", "power"), SUFFIX_TO_KIND.items(), range(4)
    ):
        extra_columns = rng.sample(["year", "flag", "count", "nothing", "a.b`c", ""], 2)
        columns = [
            name
            for name in EXPECTED_COLUMNS[kind] + extra_columns
            if file_index == 0 or rng.random() < 0.85
        ]
        rng.shuffle(columns)
        format_header = rng.choice(
            [
                str,
                str.upper,
                lambda name: f" {name.replace('_', rng.choice(' -*')).title()} ",
            ]
        )
        records = [
            _make_record(rng, columns, faulty=file_index == 3) for _ in range(25)
        ]
        files[f"sectors/{sector}/{file_index}_{suffix}_v5_6_0.csv"] = list(
            map(_format_csv_line, [map(format_header, columns), *records])
        )
    return files


def pages(rng: Random) -> list[tuple]:
    """Generate valid and malformed API response pages as ``(page_id, endpoint, body)`` tuples."""

    def drop_or_null_fields(record: dict) -> dict:
        return {
            key: rng.choice([value] * 9 + [None])
            for key, value in record.items()
            if rng.random() < 0.9
        }

    def make_country() -> dict:
        name = rng.choice(list(COUNTRY_CODES)[:-1])
        region = drop_or_null_fields({"value": rng.choice(["North", ""])})
        return drop_or_null_fields(
            {
                "id": COUNTRY_CODES[name],
                "iso2Code": "AA",
                "name": name,
                "region": region,
                "incomeLevel": region,
            }
        )

    def make_observation() -> dict:
        return drop_or_null_fields(
            {
                "indicator": {
                    "id": rng.choice(
                        [
                            *(code for table in INDICATORS.values() for code in table),
                            "other",
                        ]
                    ),
                },
                "country": {"id": "AA", "value": rng.choice(list(COUNTRY_CODES))},
                "date": rng.choice(
                    [
                        "1989",
                        "1990",
                        "2023",
                        "2024",
                        "2024-01",
                        "2025Q1",
                        "2026",
                        "n/a",
                        "202",
                        " 2024",
                    ]
                ),
                "value": rng.choice([0, -1, 2.5, 0.1, 1e15, 12345678901234567890]),
                "other": [1, {"name": "x"}],
            }
        )

    sentinel = '{"id": "LATE", "name": "Alpha"}'
    malformed_bodies = [
        None,
        "null",
        "{}",
        "[]",
        '[{"message": "busy"}]',
        "[{}, null]",
        f"[{{}}, {sentinel}]",
        f"[{{}}, [{sentinel}",
        f"[{{}}, [{sentinel}]",
        f"[{{}}, [{sentinel}]] trailing",
        f"[{{}}, [{sentinel}], 3]",
        f"[{{}}, [{sentinel}]]".replace('"', "'"),
    ]
    responses = [
        (
            "country",
            json.dumps([{}, [None, *(make_country() for _ in range(12))]], indent=1),
        )
        for _ in range(3)
    ]
    responses += [
        ("indicator", json.dumps([None, [make_observation() for _ in range(300)]]))
        for _ in range(8)
    ]
    responses += [
        ("country", "[{}, []]"),
        ("other", f"[{{}}, [{sentinel}]]"),
        *(("country", body) for body in malformed_bodies),
    ]
    return [(page_id, *page) for page_id, page in enumerate(responses)]


def sensor_readings(rng: Random) -> list[tuple]:
    """Generate readings around a DST transition, duplicating a third of them to simulate redelivery."""
    readings = [
        (
            reading_id,
            rng.randrange(4),
            rng.choice([None, "", "AAA", "AAA", "BBB"]),
            rng.choice([None, "co2", "co2", "no2", "radon"]),
            rng.choice([None, nan, -999.0, 0.0, 410.5, 415.0, 433.25]),
            (
                None
                if rng.random() < 0.1
                else DST_TRANSITION + timedelta(minutes=30 * rng.randrange(-8, 4))
            ),
            DST_TRANSITION + timedelta(days=rng.choice([0, 0, 400])),
        )
        for reading_id in range(300)
    ]
    return rng.sample(readings + readings[::3], 400)


def make_facility_reports(rng: Random, count: int) -> list[dict]:
    """Generate facility rows in which most keys are duplicated."""
    return _make_sector_rows(rng, "sector_sources", FACILITY_SECTORS, count)


def _make_outage_readings() -> list[tuple]:
    """Generate readings with gaps just under, at and just over an hour, and one across the DST transition."""
    offset_seconds = [-15_000, -11_400.5, -7_800.5, -4_200, 0, 1_800, 5_400, 90_000]
    timestamps = [
        DST_TRANSITION + timedelta(seconds=offset) for offset in offset_seconds
    ]
    return [
        (1_000 + index, 9, "AAA", "co2", 400.0, timestamp, timestamp)
        for index, timestamp in enumerate(timestamps)
    ]


def _make_national_totals(rng: Random) -> list[tuple]:
    names = [*COUNTRY_CODES, None, "ÎLE GAMMA ", "Beta", "Omega"]
    values = [None, nan, 0.0, -1.5, 2.0, 2.0, 3.25, 10.0, 11.0, 48.5]
    rows = [
        (year, name, rng.choice(values))
        for name, year in product(names, [None, *YEARS])
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    return [*rows, (2020, "Lone", 1.0), *((year, "Constant", 0.1) for year in YEARS)]


def _make_indicators(rng: Random, table: str) -> list[dict]:
    return [
        {
            column: rng.choice(_CHOICES.get(column, _QUANTITIES))
            for column in SCHEMAS[table]
        }
        | {
            "country": name,
            "year": year,
            "iso3_code": code,
            "iso2_code": code and code[:2],
        }
        for (name, code), year in product(COUNTRY_CODES.items(), YEARS)
        if rng.random() < 0.95
    ]


def _make_sector_rows(rng: Random, table: str, sectors, count: int) -> list[dict]:
    def make_row() -> dict:
        numeric_choices = {
            name: _QUANTITIES
            for name, data_type in SCHEMAS[table].items()
            if data_type == "double"
        }
        choices = numeric_choices | _CHOICES | {"sector": sectors}
        values = {
            name: rng.choice(choices[name])
            for name in SCHEMAS[table]
            if name in choices
        }
        if "end_time" in SCHEMAS[table] and values["start_time"] and rng.random() < 0.9:
            values["end_time"] = values["start_time"] + timedelta(
                days=rng.choice([20, 20, 20, 31, 365])
            )
        return values

    rows = [make_row() for _ in range(count)]
    return rows + rows[::10]


def _make_weather_grids(rng: Random) -> list[tuple]:
    def make_grid(min_value: float) -> list:
        return [
            [
                rng.choice([nan, None, *(min_value + step / 4 for step in range(12))])
                for _ in range(3)
            ]
            for _ in range(3)
        ]

    rows = [
        (
            file_name,
            datetime(year, month, 1, hour),
            [50.25, 50.0, 49.75],
            [-0.25, signed_zero, 2.25],
            make_grid(280),
            make_grid(0),
        )
        for file_name, hour, signed_zero in (
            ("aa_a.nc", 0, 0.0),
            ("aa_b.nc", 6, -0.0),
            ("bb", 0, 0.0),
            ("CC_a.nc", 0, 0.0),
        )
        for year, month in product(YEARS[3:], range(1, 13))
        if rng.random() < 0.97
    ]
    return [
        *rows,
        *rows[::7],
        (
            "dd_odd.nc",
            datetime(2023, 12, 31, 23),
            [61.0, None, nan, 61.0],
            [-8.0, 2.0],
            [[1.0], None, [], [2.0, 3.0, 4.0]],
            None,
        ),
        ("dd_odd.nc", DST_TRANSITION, [50.0], [0.0], None, None),
        ("_bare.nc", datetime(2020, 1, 1), [], [0.0], [[1.0]], [[1.0]]),
    ]


def _make_record(rng: Random, columns: list[str], faulty: bool) -> list[str]:
    def make_cell(name: str) -> str:
        category = (
            "time"
            if name.endswith(("_time", "_date"))
            else "number" if name in _NUMERIC_COLUMNS else name
        )
        if faulty and category in _INVALID_CELLS and rng.random() < 0.15:
            return rng.choice(_INVALID_CELLS[category])
        return rng.choice(_VALID_CELLS.get(category, _VALID_CELLS["text"]))

    cells = list(map(make_cell, columns))
    if faulty and rng.random() < 0.1:
        return [*cells, ""]
    return cells[: rng.randint(1, len(cells))] if rng.random() < 0.1 else cells


def _format_csv_line(cells) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(cells)
    return buffer.getvalue()[:-1]
