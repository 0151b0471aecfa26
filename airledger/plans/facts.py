"""Two 22-column fact tables that combine national totals, context indicators and the five sectors.

Totals join to context on exact country name and year. All other joins use the context's ISO3 code,
so a total with no matching context is null in every column except its name, year and value.
"""

import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year
from airledger.functions.values import all_not_null
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.operators.products import fan_out_join
from airledger.plans import staging
from airledger.quality.checks import require_unique_key
from airledger.sources.schemas import SCHEMAS, SECTORS
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BY_COUNTRY_TABLE = "fct_emissions_by_country"
COUNTRY_YEAR_TABLE = "fct_country_year"

FACT_KEY = ["country_name", "emission_year"]
TOTAL_COLUMN = "total_emissions_mtco2"

# Columns from the national totals and context indicators.
CORE_COLUMNS = (
    "country_name",
    "iso3",
    "emission_year",
    "region_name",
    "income_level",
    "population",
    "gdp_usd",
    "renewable_pct",
    TOTAL_COLUMN,
)

# Columns joined on the ISO3 country code.
MEASURES = (
    "wb_co2_kt",
    "co2_per_capita",
    "agriculture_emission_tonnes",
    "agriculture_facility_count",
    "power_emission_tonnes",
    "power_facility_count",
    "power_owner_count",
    "transportation_emission_tonnes",
    "transportation_facility_count",
    "transportation_operator_count",
    "waste_emission_tonnes",
    "waste_facility_count",
    "buildings_emission_tonnes",
)

SECTOR_TONNES_COLUMNS = {sector: f"{sector}_emission_tonnes" for sector in SECTORS}

ISO3_YEAR_KEY = ["iso3", "emission_year"]

# Measures aggregated with max per ISO3 code and year. All other yearly measures are summed.
_INDICATOR_COLUMNS = ("wb_co2_kt", "co2_per_capita")

# Maps each count measure to its sector and the column to count: facility IDs or owner/operator names.
_FACILITY_COUNTS = {
    "power_facility_count": ("power", "facility"),
    "power_owner_count": ("power", "name"),
    "transportation_facility_count": ("transportation", "facility"),
    "transportation_operator_count": ("transportation", "name"),
    "waste_facility_count": ("waste", "facility"),
}


def build_emissions_by_country(models: Mapping[str, DataFrame]) -> DataFrame:
    """Join each staged total to every combination of matching rows in the other staging ``models``.

    The sector models have one row per subsector, gas and period, but are joined on country and year
    only. The join fans out each total, so sums over this table are inflated. Analyses
    should use :func:`country_year`.
    """
    totals_df, *measure_dfs = build_fan_out_inputs(models).values()
    return fan_out_join(totals_df, measure_dfs, ISO3_YEAR_KEY).select(
        *CORE_COLUMNS, *MEASURES
    )


def build_fan_out_inputs(models: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the totals with context, emission indicators and five sectors, using the fact table's column names."""
    totals_df = models["stg_national_totals"].withColumnRenamed(
        "emissions_mtco2", TOTAL_COLUMN
    )
    inputs = {
        "total": _with_context(totals_df, models["stg_indicator_context"]),
        "indicator": _select_indicator_rows(models["stg_indicator_emissions"]),
    }
    for sector in staging.SECTOR_MODELS:
        prefix = f"{sector}_"
        sector_columns = [
            F.col(name.removeprefix(prefix)).alias(name)
            for name in MEASURES
            if name.startswith(prefix)
        ]
        inputs[sector] = (
            models[f"stg_{sector}"]
            .withColumnsRenamed(staging.SHORT_COLUMN_NAMES)
            .select(*ISO3_YEAR_KEY, *sector_columns)
        )
    return inputs


def build_yearly_totals(raw: RawTables) -> DataFrame:
    """Return one total per country and year, taking the maximum if several were reported."""
    return (
        staging.national_totals(raw)
        .groupBy(*FACT_KEY)
        .agg(F.max("emissions_mtco2").alias(TOTAL_COLUMN))
    )


def get_latest_year(totals_df: DataFrame) -> int | None:
    """Return the latest year with a total. Filtering on this literal enables predicate pushdown in every scan."""
    return totals_df.agg(F.max("emission_year")).first()[0]


def country_year(
    raw: RawTables,
    measures: Sequence[str] = MEASURES,
    gas: str = "co2",
    exclude: Collection[str] = (),
) -> DataFrame:
    """Build the fact table with one row per country and year.

    Each input is aggregated to that grain before joining. Facility and owner counts are recomputed
    from the raw rows because distinct counts are not additive across subsectors.

    Args:
        measures: Measures to include alongside the core columns. Only the tables they need are read.
        gas: Gas to report in the sector columns.
        exclude: Country names to filter out, such as a world total.
    """
    totals_df = build_yearly_totals(raw)
    if exclude:
        totals_df = totals_df.filter(~F.col("country_name").isin(*exclude))
    context_df = staging.indicator_context(raw)
    if "agriculture_facility_count" in measures:
        # Farm counts have no year and need a shuffle on iso3 alone, which is cheapest while the rows are still narrow.
        facts_df = _with_context(
            totals_df,
            skew_aware_join(context_df, _count_farms(raw), ["iso3"]),
            "agriculture_facility_count",
        )
    else:
        facts_df = _with_context(totals_df, context_df)

    if measure_dfs := list(_iter_measure_inputs(raw, set(measures), gas)):
        # The inputs have disjoint measure columns, so their union needs only one aggregation and one join.
        combined_df = union_by_name(measure_dfs)
        available_measures = [name for name in measures if name in combined_df.columns]
        agg_exprs = [
            (F.max(name) if name in _INDICATOR_COLUMNS else F.sum(name)).alias(name)
            for name in available_measures
        ]
        facts_df = skew_aware_join(
            facts_df, combined_df.groupBy(*ISO3_YEAR_KEY).agg(*agg_exprs), ISO3_YEAR_KEY
        )
    return facts_df.select(*CORE_COLUMNS, *measures)


def load_facts(spark: SparkSession, location: str, *measures: str) -> DataFrame:
    """Read the fact table at ``location`` if it exists; otherwise build it from the raw tables with the given measures."""
    warehouse = Warehouse(spark, location)
    if warehouse.has(COUNTRY_YEAR_TABLE):
        return _read_stored_facts(warehouse)
    return country_year(RawTables.open(spark, location), measures)


def load_totals(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`load_facts`, but return only the country name, year and total."""
    warehouse = Warehouse(spark, location)
    if warehouse.has(COUNTRY_YEAR_TABLE):
        return _read_stored_facts(warehouse).select(*FACT_KEY, TOTAL_COLUMN)
    return build_yearly_totals(RawTables.open(spark, location))


def publish_emissions_by_country(
    models: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the fan-out fact table, which holds every combination of matching rows."""
    return warehouse.replace(BY_COUNTRY_TABLE, build_emissions_by_country(models))


def publish_country_year(
    raw: RawTables,
    warehouse: Warehouse,
    gas: str = "co2",
    exclude: Collection[str] = (),
    table: str = COUNTRY_YEAR_TABLE,
) -> DataFrame:
    """Overwrite the country-year fact table, provided its key is non-null and unique.

    Downstream analyses assume the table holds CO2, so other gases are written to ``<table>_<gas>``.
    """
    target_table = table if gas == "co2" else re.sub(r"\W", "_", f"{table}_{gas}")
    return warehouse.replace(
        target_table,
        country_year(raw, gas=gas, exclude=exclude),
        check=require_unique_key(*FACT_KEY),
    )


def _read_stored_facts(warehouse: Warehouse) -> DataFrame:
    """Read the stored fact table, warning if a raw table has been loaded since it was built."""
    built_at = warehouse.publication(COUNTRY_YEAR_TABLE).published_at
    input_tables = [
        name for name in warehouse.tables() if name in SCHEMAS or name.startswith("ct_")
    ]
    if newer_tables := [
        name
        for name in input_tables
        if warehouse.publication(name).published_at > built_at
    ]:
        log.warning(
            "%s is older than %s; run that job again to bring it up to date",
            COUNTRY_YEAR_TABLE,
            ", ".join(newer_tables),
        )
    return warehouse.read(COUNTRY_YEAR_TABLE)


def _with_context(
    totals_df: DataFrame, context_df: DataFrame, *extra_columns: str
) -> DataFrame:
    context_df = context_df.withColumnRenamed("observation_year", "emission_year")
    return totals_df.join(context_df, FACT_KEY, "left").select(
        *CORE_COLUMNS, *extra_columns
    )


def _iter_measure_inputs(
    raw: RawTables, measures: set[str], gas: str
) -> Iterator[DataFrame]:
    """Yield the inputs for the requested measures, before aggregation by ISO3 code and year."""
    if measures & {"wb_co2_kt", "co2_per_capita"}:
        yield _select_indicator_rows(staging.indicator_emissions(raw))
    if sectors := [
        sector
        for sector, tonnes_column in SECTOR_TONNES_COLUMNS.items()
        if tonnes_column in measures
    ]:
        yield _select_sector_tonnes(raw, sectors, gas)
    if count_specs := {
        name: spec for name, spec in _FACILITY_COUNTS.items() if name in measures
    }:
        yield _count_facilities(raw, count_specs, gas)


def _select_indicator_rows(indicators_df: DataFrame) -> DataFrame:
    renamed_df = indicators_df.withColumnsRenamed(
        {"observation_year": "emission_year", "co2_kt": "wb_co2_kt"}
    )
    return renamed_df.select(*ISO3_YEAR_KEY, "wb_co2_kt", "co2_per_capita")


def _select_gas_rows(
    raw: RawTables, kind: str, sectors: Sequence[str], gas: str
) -> DataFrame:
    gas_df = raw.sector(kind, *sectors).filter(
        (F.col("gas") == gas) & all_not_null("iso3_country", "start_time")
    )
    return gas_df.select("*", F.col("iso3_country").alias("iso3"), emission_year())


def _select_sector_tonnes(
    raw: RawTables, sectors: Sequence[str], gas: str
) -> DataFrame:
    tonnes_columns = [
        F.when(F.col("sector") == sector, F.col("emissions_quantity")).alias(
            SECTOR_TONNES_COLUMNS[sector]
        )
        for sector in sectors
    ]
    return _select_gas_rows(raw, "country", sectors, gas).select(
        *ISO3_YEAR_KEY, *tonnes_columns
    )


def _count_facilities(
    raw: RawTables, count_specs: Mapping[str, tuple[str, str]], gas: str
) -> DataFrame:
    """Return partial counts for the caller to sum. Facility rows are scanned once and deduplicated to facility-years."""
    sector_column = F.col("sector")
    sectors = sorted({sector for sector, _ in count_specs.values()})
    is_operator_row = F.lit("transportation_operator_count" in count_specs) & (
        sector_column == "transportation"
    )
    facilities_df = _select_gas_rows(raw, "sources", sectors, gas).select(
        *ISO3_YEAR_KEY,
        sector_column,
        F.col("source_id").alias("facility"),
        F.when(is_operator_row, F.col("source_name")).alias("name"),
    )
    facilities_df = facilities_df.distinct()
    if "power_owner_count" in count_specs:
        facilities_df = _with_owner_names(facilities_df, raw)
    count_columns = [
        F.when(sector_column == sector, F.col(column)).alias(name)
        for name, (sector, column) in count_specs.items()
    ]
    return _partial_distinct_counts(facilities_df, is_operator_row).select(
        *ISO3_YEAR_KEY, *count_columns
    )


def _with_owner_names(facilities_df: DataFrame, raw: RawTables) -> DataFrame:
    """Expand each power plant to one row per owner ``name``, keeping ``facility`` on only one to avoid double counting."""
    # Keep the IDs of non-power rows for the join: null keys would all go to one task and cause skew.
    sources_df = facilities_df.withColumnRenamed("facility", "source_id")
    is_plant = F.col("sector") == "power"
    joined_df = staging.with_plant_owners(
        sources_df, raw, "parent_name", is_plant=is_plant
    )
    facility = F.when(F.col("first_owner"), F.col("source_id"))
    name = F.when(is_plant, F.col("parent_name")).otherwise(F.col("name"))
    return joined_df.select(
        *ISO3_YEAR_KEY, "sector", facility.alias("facility"), name.alias("name")
    )


def _partial_distinct_counts(
    facilities_df: DataFrame, is_operator_row: Column
) -> DataFrame:
    """Return partial ``facility`` and ``name`` counts that sum to the distinct counts per ISO3 code, year and sector.

    Facility IDs repeat only where ``is_operator_row`` is true, once per name. Other IDs are counted without being shuffled.
    """
    # Explode each operator row into two: one to count its ID and one to count its name.
    is_id_row = F.explode(
        F.when(is_operator_row, F.lit([True, False])).otherwise(F.lit([False]))
    )
    exploded_df = facilities_df.withColumn("for_id", is_id_row).withColumns(
        {
            "id": F.when(F.col("for_id"), F.col("facility")),
            "name": F.when(~F.col("for_id"), F.col("name")),
        }
    )
    counts_df = exploded_df.groupBy(*ISO3_YEAR_KEY, "sector", "id", "name").agg(
        F.when(is_operator_row, F.isnotnull("id").cast("bigint"))
        .otherwise(F.count("facility"))
        .alias("facility")
    )
    return counts_df.withColumn("name", F.isnotnull("name").cast("bigint"))


def _count_farms(raw: RawTables) -> DataFrame:
    by_country = raw.sector("ownership", "agriculture").groupBy(
        F.col("iso3_country").alias("iso3")
    )
    return by_country.agg(
        F.count_distinct("source_name").alias("agriculture_facility_count")
    )
