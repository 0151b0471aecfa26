"""Harmonize the three sources of country-level emissions into one table.

The sources overlap, so values can be compared across ``dataset`` but must never be summed across it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year
from airledger.functions.units import (
    TONNES_PER_MEGATONNE,
    WARMING_POTENTIALS,
    to_tonnes,
)
from airledger.functions.values import map_lookup
from airledger.operators.frames import run_concurrently, union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import deduplicate_by_key
from airledger.plans.normalize import resolve_countries
from airledger.sources.scratch import stage
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

TABLE = "harmonized_emissions"
REJECTED_TABLE = "harmonized_emissions_set_aside"

# Indicator column for each gas. Despite the _kt suffix, all hold megatonnes of CO2-equivalent.
_INDICATOR_COLUMN_BY_GAS = {
    "co2": "co2_kt",
    "ch4": "methane_kt",
    "n2o": "nitrous_oxide_kt",
}

_GROUP_KEY = ["dataset", "iso3", "emission_year", "sector", "gas"]


def harmonize(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write deduplicated emissions in tonnes of CO2-equivalent, partitioned by year, and return the table.

    The latest record per key is kept, with ties broken by the highest value. ``origin`` holds the source's
    original country name or the source file. Records missing an ISO3 code or year, and latest records
    with no convertible value, are quarantined in a separate table with a ``reason``.
    """
    readers = {
        "national_totals": _harmonize_totals,
        "indicator_emissions": _harmonize_indicators,
        "sector_country": _harmonize_inventory,
    }
    records_df = union_by_name(
        read(raw).withColumn("dataset", F.lit(name)) for name, read in readers.items()
    )
    records_df = records_df.withColumn(
        "iso3", F.nullif(F.upper(F.trim("iso3")), F.lit(""))
    )
    missing_key_reason = F.when(F.isnull("iso3"), "no_code").when(
        F.isnull("emission_year"), "no_year"
    )
    dedup_key = [*_GROUP_KEY, "subsector", "start_time"]
    latest_df = deduplicate_by_key(
        records_df.filter(missing_key_reason.isNull()),
        dedup_key,
        ["modified_date", "co2e_tonnes"],
    )
    combined_df = union_by_name(
        [latest_df, records_df.filter(missing_key_reason.isNotNull())]
    )

    with stage(
        combined_df.withColumn(
            "reason", missing_key_reason.when(F.isnull("co2e_tonnes"), "no_value")
        ),
        "reason",
    ) as staged_df:
        write_valid = partial(
            warehouse.replace,
            TABLE,
            staged_df.filter(F.isnull("reason")).drop("reason"),
            "emission_year",
        )
        write_rejected = partial(
            warehouse.replace, REJECTED_TABLE, staged_df.filter(F.isnotnull("reason"))
        )
        return run_concurrently(warehouse.spark, [write_valid, write_rejected])[0]


def yearly_figures(records_df: DataFrame) -> DataFrame:
    """Return the record count and total CO2-equivalent tonnes by dataset, country, year, sector and gas."""
    return records_df.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("record_count"), F.sum("co2e_tonnes").alias("co2e_tonnes")
    )


def _harmonize_totals(raw: RawTables) -> DataFrame:
    totals_df = raw["national_totals"]
    return skew_aware_join(
        totals_df, resolve_countries(totals_df, raw["country_aliases"]), ["country"]
    ).select(
        "iso3",
        F.col("year").alias("emission_year"),
        F.lit("total").alias("sector"),
        F.lit("co2").alias("gas"),
        (F.col("emissions_mtco2") * TONNES_PER_MEGATONNE).alias("co2e_tonnes"),
        F.col("country").alias("origin"),
    )


def _harmonize_indicators(raw: RawTables) -> DataFrame:
    gas_structs = [
        F.struct(
            F.lit(gas).alias("gas"),
            (F.col(column) * TONNES_PER_MEGATONNE).alias("co2e_tonnes"),
        )
        for gas, column in _INDICATOR_COLUMN_BY_GAS.items()
    ]
    return (
        raw["indicator_emissions"]
        .filter(~F.col("region").eqNullSafe("Aggregates"))
        .select(
            F.col("iso3_code").alias("iso3"),
            F.col("year").alias("emission_year"),
            F.lit("total").alias("sector"),
            F.inline(F.array(*gas_structs)),
            F.col("country").alias("origin"),
        )
    )


def _harmonize_inventory(raw: RawTables) -> DataFrame:
    tonnes = to_tonnes(F.col("emissions_quantity"), F.col("emissions_quantity_units"))
    return raw["sector_country"].select(
        F.col("iso3_country").alias("iso3"),
        emission_year(),
        "sector",
        "gas",
        "subsector",
        "start_time",
        "modified_date",
        (tonnes * map_lookup(F.col("gas"), WARMING_POTENTIALS)).alias("co2e_tonnes"),
        F.col("_source_file").alias("origin"),
    )
