"""Load JSON pages from the statistics service into indicator tables keyed by country and year.

A valid page is ``[metadata, [record, ...]]``. Pages may have been fetched more than once, so records
are deduplicated by keeping the latest: highest page ID first, then last position within the page.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.sources.landing import LandingZone
from airledger.sources.schemas import SCHEMAS
from airledger.sources.scratch import checkpoint
from airledger.sources.warehouse import Warehouse

PAGE_REPORT = "unreadable_pages"

YEARS = (1990, 2025)

# Per target table, maps the service's indicator codes to column names.
INDICATORS = {
    "indicator_emissions": {
        "EN.GHG.CO2.MT.CE.AR5": "co2_kt",
        "EN.GHG.CO2.PC.CE.AR5": "co2_per_capita",
        "EN.GHG.CH4.MT.CE.AR5": "methane_kt",
        "EN.GHG.N2O.MT.CE.AR5": "nitrous_oxide_kt",
    },
    "indicator_context": {
        "NY.GDP.MKTP.CD": "gdp_usd",
        "SP.POP.TOTL": "population",
        "EG.USE.PCAP.KG.OE": "energy_use_pc",
        "EG.ELC.RNEW.ZS": "renewable_pct",
    },
}

_COUNTRY_SCHEMA = "struct<id:string, iso2Code:string, name:string, region:struct<value:string>, incomeLevel:struct<value:string>>"
_INDICATOR_SCHEMA = "struct<indicator:struct<id:string>, country:struct<value:string>, date:string, value:double>"

# Maps each lookup column to its field path in a country record.
_COUNTRY_FIELDS = {
    "iso2_code": "iso2Code",
    "iso3_code": "id",
    "region": "region.value",
    "income_level": "incomeLevel.value",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_page_body(pages: DataFrame) -> DataFrame:
    """Add ``parts``, the body's elements as strings, or null unless the body is exactly one JSON array.

    The parser ignores anything after the first value, so a sentinel field is appended to detect trailing content.
    """
    wrapped = F.concat(F.lit('{"parts":'), "body", F.lit(',"closed":true}'))
    parsed = pages.withColumn(
        "page",
        F.from_json(
            wrapped, "parts array<string>, closed boolean", _STRICT_JSON_OPTIONS
        ),
    )
    return parsed.withColumn("parts", F.when(F.col("page.closed"), F.col("page.parts")))


def _extract_records_json() -> Column:
    return F.when(
        (F.size("parts") == 2) & F.get("parts", 1).startswith("["), F.get("parts", 1)
    )


def parse_page_records(
    pages: DataFrame, endpoint: str, record_schema: str
) -> DataFrame:
    """Return each ``record`` from an endpoint's valid pages, with a ``recency`` that is higher for later records."""
    records = F.from_json(
        _extract_records_json(), f"array<{record_schema}>", _STRICT_JSON_OPTIONS
    )
    # Encoding (page_id, position) as one number lets Spark use hash aggregation instead of sort aggregation.
    recency = F.col("page_id").cast("decimal(19, 0)") * (1 << 31) + F.col("position")
    return (
        _parse_page_body(pages.filter(F.col("endpoint") == endpoint))
        .select("page_id", F.posexplode(records).alias("position", "record"))
        .select("record", recency.alias("recency"))
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that have no readable record list and should be refetched, each with its ``problem``."""
    problem = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("parts"), "not_a_json_array")
        .when(_extract_records_json().isNull(), "no_record_list")
    )
    # Exploding instead of filtering keeps the optimizer from parsing the body once per condition.
    non_null_problem = F.explode(F.array_compact(F.array(problem)))
    return _parse_page_body(pages).select(
        "page_id", "endpoint", non_null_problem.alias("problem")
    )


def country_lookup(pages: DataFrame) -> DataFrame:
    """Return codes, region and income level from the latest record per country name, filling nulls with ''."""
    records = parse_page_records(pages, "country", _COUNTRY_SCHEMA).filter(
        F.isnotnull("record.name")
    )
    latest = records.groupBy(F.col("record.name").alias("country")).agg(
        F.max_by("record", "recency").alias("record"),
        F.count("*").alias("record_count"),
    )
    fields = [
        F.coalesce(f"record.{path}", F.lit("")).alias(name)
        for name, path in _COUNTRY_FIELDS.items()
    ]
    return latest.select("country", *fields, "record_count")


def indicator_values(
    pages: DataFrame, indicators: Mapping[str, str], years: Sequence[int] = YEARS
) -> DataFrame:
    """Pivot indicators into columns by country name and year, keeping the latest value even if it is null."""
    observations = parse_page_records(pages, "indicator", _INDICATOR_SCHEMA).select(
        F.col("record.country.value").alias("country"),
        F.regexp_extract("record.date", r"\A\d{4}", 0).try_cast("int").alias("year"),
        F.col("record.indicator.id").alias("code"),
        "record.value",
        "recency",
    )
    code_col = F.col("code")
    recency = F.col("recency")
    latest = [
        F.max_by("value", F.when(code_col == code, recency)).alias(name)
        for code, name in indicators.items()
    ]
    return (
        observations.filter(
            F.isnotnull("country")
            & F.col("year").between(*years)
            & code_col.isin(*indicators)
        )
        .groupBy("country", "year")
        .agg(*latest)
    )


def load_indicators(
    zone: LandingZone,
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(INDICATORS),
    years: Sequence[int] = YEARS,
) -> dict[str, DataFrame]:
    """Overwrite the given indicator tables and the unreadable pages report, and return the tables by name.

    Each table omits the country-year rows in which all of its indicators are null.
    """
    pages = zone.pages()
    pending = [table for table in tables if not warehouse.is_done(table)]
    outputs = {PAGE_REPORT: unreadable_pages(pages)}
    if pending:
        indicators = {
            code: name for table in pending for code, name in INDICATORS[table].items()
        }
        values = indicator_values(pages, indicators, years).join(
            country_lookup(pages), "country", "left"
        )
        if len(pending) > 1:
            values = checkpoint(values)
        for table in pending:
            outputs[table] = values.select(*SCHEMAS[table]).dropna(
                "all", subset=list(INDICATORS[table].values())
            )
    warehouse.replace_all(outputs)
    return {table: warehouse.read(table) for table in tables}
