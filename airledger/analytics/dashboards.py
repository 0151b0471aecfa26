"""Build the source tables for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.statistics import weighted_mean
from airledger.functions.units import TONNES_PER_MEGATONNE
from airledger.functions.values import all_not_null, map_lookup
from airledger.operators.joins import with_group_aggregates
from airledger.plans.facts import TOTAL_COLUMN

NATION_GROUPS = {
    "High income": "industrial",
    "Upper middle income": "developing",
    "Lower middle income": "developing",
    "Low income": "developing",
}


def heat_map(facts: DataFrame) -> DataFrame:
    """Return CO2 per capita by country and year, and its ratio to that year's population-weighted world mean."""
    output_columns = [
        "country_name",
        "iso3",
        "region_name",
        "emission_year",
        "co2_per_capita",
    ]
    population = F.when(F.col("population") > 0, F.col("population"))
    df = facts.filter(all_not_null("co2_per_capita")).select(
        *output_columns, "population"
    )
    df = with_group_aggregates(
        df,
        ["emission_year"],
        world_per_capita=weighted_mean(F.col("co2_per_capita"), population),
    )
    relative_to_world = F.try_divide("co2_per_capita", "world_per_capita").alias(
        "relative_to_world"
    )
    return df.select(*output_columns, "world_per_capita", relative_to_world)


def trend_lines(facts: DataFrame) -> DataFrame:
    """Return yearly total and per-capita emissions for industrial and developing nations."""
    has_population = F.col("population") > 0
    megatonnes, population = (
        F.sum(F.when(has_population, F.col(name)))
        for name in (TOTAL_COLUMN, "population")
    )
    return (
        facts.filter(F.col("income_level").isin(*NATION_GROUPS))
        .groupBy(
            map_lookup(F.col("income_level"), NATION_GROUPS).alias("nation_group"),
            "emission_year",
        )
        .agg(
            F.count("*").alias("country_count"),
            F.sum(TOTAL_COLUMN).alias(TOTAL_COLUMN),
            F.try_divide(TONNES_PER_MEGATONNE * megatonnes, population).alias(
                "tonnes_per_person"
            ),
        )
    )
