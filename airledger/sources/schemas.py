"""Declared schemas of the input tables. Columns missing from a stored table are read as null."""

SECTORS = ("agriculture", "buildings", "power", "transportation", "waste")

# Sectors that report facility-level emissions.
FACILITY_SECTORS = ("power", "transportation", "waste")

# Kinds of sector data. The input table sector_<kind> is the union of that kind across all sectors.
KINDS = ("country", "sources", "ownership", "confidence")

_INDICATOR_KEYS = {
    "country": "string",
    "iso2_code": "string",
    "iso3_code": "string",
    "region": "string",
    "income_level": "string",
    "year": "int",
}

SCHEMAS = {
    "landing_lines": {"path": "string", "line_no": "bigint", "line": "string"},
    "indicator_pages": {
        "page_id": "bigint",
        "endpoint": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "weather_grids": {
        "file_name": "string",
        "time": "timestamp_ntz",
        "latitude": "array<double>",
        "longitude": "array<double>",
        "t2m": "array<array<double>>",
        "tp": "array<array<double>>",
    },
    "sensor_readings": {
        "reading_id": "bigint",
        "sensor_id": "bigint",
        "iso3_country": "string",
        "pollutant": "string",
        "concentration": "double",
        "event_time": "timestamp_ntz",
        "sent_time": "timestamp_ntz",
    },
    "national_totals": {
        "year": "int",
        "country": "string",
        "emissions_mtco2": "double",
    },
    "indicator_emissions": {
        **_INDICATOR_KEYS,
        "co2_kt": "double",
        "co2_per_capita": "double",
        "methane_kt": "double",
        "nitrous_oxide_kt": "double",
    },
    "indicator_context": {
        **_INDICATOR_KEYS,
        "gdp_usd": "double",
        "population": "double",
        "energy_use_pc": "double",
        "renewable_pct": "double",
    },
    "country_aliases": {"alias_name": "string", "iso3_code": "string"},
    "sector_country": {
        "iso3_country": "string",
        "sector": "string",
        "subsector": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "gas": "string",
        "emissions_quantity": "double",
        "emissions_quantity_units": "string",
        "created_date": "timestamp_ntz",
        "modified_date": "timestamp_ntz",
        "_source_file": "string",
    },
    "sector_sources": {
        "source_id": "bigint",
        "source_name": "string",
        "source_type": "string",
        "iso3_country": "string",
        "sector": "string",
        "subsector": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "lat": "double",
        "lon": "double",
        "gas": "string",
        "emissions_quantity": "double",
        "activity": "double",
        "activity_units": "string",
        "emissions_factor": "double",
        "capacity": "double",
        "capacity_units": "string",
        "capacity_factor": "double",
        "created_date": "timestamp_ntz",
        "modified_date": "timestamp_ntz",
        "_source_file": "string",
    },
    "sector_ownership": {
        "source_id": "bigint",
        "source_name": "string",
        "iso3_country": "string",
        "sector": "string",
        "source_subsector": "string",
        "parent_name": "string",
        "parent_entity_type": "string",
        "overall_share_percent": "double",
        "source_operator": "string",
        "source_operator_id": "string",
        "percentage_of_operation": "double",
        "_source_file": "string",
    },
    "sector_confidence": {
        "source_id": "bigint",
        "sector": "string",
        "start_time": "timestamp_ntz",
        "capacity": "string",
        "_source_file": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark's readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def get_sector_table_name(sector: str, kind: str) -> str:
    """Return the warehouse table name for a sector and kind of data."""
    return f"ct_{sector}_{kind}"
