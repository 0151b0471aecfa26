"""Normalize units, gases and country names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year
from airledger.functions.units import TONNES_PER_UNIT, WARMING_POTENTIALS, to_tonnes
from airledger.functions.values import all_not_null, normalize_label, map_lookup
from airledger.operators.joins import skew_aware_join
from airledger.sources.tables import RawTables


def to_co2e(
    inventory_df: DataFrame,
    warming_potentials: Mapping[str, float] = WARMING_POTENTIALS,
    tonnes_per_unit: Mapping[str, float] = TONNES_PER_UNIT,
) -> DataFrame:
    """Return tonnes of CO2-equivalent per country, sector and year, with counts of converted and skipped rows.

    Rows already in CO2-equivalent have no entry in ``warming_potentials`` and are skipped to avoid double counting.
    """
    tonnes = to_tonnes(
        F.col("emissions_quantity"), F.col("emissions_quantity_units"), tonnes_per_unit
    )
    return (
        inventory_df.filter(all_not_null("iso3_country", "sector", "start_time"))
        .withColumn("co2e", tonnes * map_lookup(F.col("gas"), warming_potentials))
        .groupBy("iso3_country", "sector", emission_year())
        .agg(
            F.sum("co2e").alias("co2e_tonnes"),
            F.count("co2e").alias("converted_rows"),
            F.count_if(F.isnull("co2e")).alias("skipped_rows"),
        )
    )


def resolve_countries(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Map each distinct ``country`` to an ISO3 code using the alias table, ignoring case and surrounding whitespace.

    ``status`` is ``matched``, ``unmatched``, or ``ambiguous`` if the name maps to multiple codes.
    """
    countries_df = (
        df.filter(all_not_null("country"))
        .groupBy("country")
        .agg(F.count("*").alias("row_count"))
    )
    codes_df = (
        aliases_df.filter(all_not_null("alias_name", "iso3_code"))
        .groupBy(normalize_label("alias_name").alias("name"))
        .agg(
            F.count_distinct("iso3_code").alias("code_count"),
            F.min("iso3_code").alias("iso3"),
        )
    )
    code_count = F.zeroifnull("code_count")
    return skew_aware_join(
        countries_df.withColumn("name", normalize_label("country")), codes_df, ["name"]
    ).select(
        "country",
        F.when(code_count == 1, F.col("iso3")).alias("iso3"),
        F.when(code_count == 0, "unmatched")
        .when(code_count == 1, "matched")
        .otherwise("ambiguous")
        .alias("status"),
        code_count.alias("code_count"),
        "row_count",
    )


def standardize_country_names(raw: RawTables) -> DataFrame:
    """Return the national totals with unmatched country names replaced by the names used in the indicators.

    A name with no match in the context join leaves nearly all fact columns null. It is replaced only if the
    alias table maps it to exactly one ISO3 code and the indicators have a name for that code.
    """
    totals_df = raw["national_totals"]
    context_df = raw["indicator_context"]
    known_countries_df = context_df.select("country").distinct()
    unmatched_df = resolve_countries(totals_df, raw["country_aliases"]).join(
        known_countries_df, "country", "left_anti"
    )
    name_mapping_df = skew_aware_join(
        unmatched_df.filter(F.col("iso3") != ""),
        get_latest_country_names(context_df),
        ["iso3"],
        "inner",
    )
    joined_df = skew_aware_join(
        totals_df, name_mapping_df.select("country", "country_name"), ["country"]
    )
    return joined_df.withColumn("country", F.coalesce("country_name", "country")).drop(
        "country_name"
    )


def get_latest_country_names(context_df: DataFrame) -> DataFrame:
    """Return the country name and region from each ISO3 code's latest year, breaking ties by ascending name."""
    latest = F.min(
        F.struct((-F.col("year").cast("bigint")).alias("age"), "country", "region")
    )
    return context_df.groupBy(F.col("iso3_code").alias("iso3")).agg(
        latest["country"].alias("country_name"), latest["region"].alias("region_name")
    )
