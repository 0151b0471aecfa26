"""Country rankings by year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.values import all_not_null
from airledger.operators.ranking import top_per_group, with_percentiles, with_ranks
from airledger.plans.facts import FACT_KEY, TOTAL_COLUMN

YEAR_KEYS = ["emission_year"]

# Region label that the indicator data uses for multi-country aggregates.
AGGREGATES_REGION = "Aggregates"


def top_emitters(facts: DataFrame, year: int | None, top_n: int = 10) -> DataFrame:
    """Return a year's top countries by total emissions, ranked in ``position``. Ties are broken by country name."""
    return top_per_group(
        facts.filter(F.col("emission_year") == year),
        YEAR_KEYS,
        [F.desc(TOTAL_COLUMN), "country_name"],
        top_n,
    )


def per_capita_rank_shift(facts: DataFrame) -> DataFrame:
    """Rank countries by per-capita and total emissions. A positive ``rank_shift`` means a country ranks higher per capita."""
    df = facts.filter(all_not_null("co2_per_capita")).select(
        *FACT_KEY, "co2_per_capita", TOTAL_COLUMN
    )
    ranked = with_ranks(
        df,
        YEAR_KEYS,
        {
            "per_capita_rank": F.negative("co2_per_capita"),
            "total_rank": F.negative(TOTAL_COLUMN),
        },
    )
    return ranked.withColumn(
        "rank_shift", F.col("total_rank") - F.col("per_capita_rank")
    )


def renewables_ranking(facts: DataFrame, income_level: str) -> DataFrame:
    """Rank the countries in an income level by renewable share, descending with nulls last."""
    df = facts.filter(F.col("income_level") == income_level).select(
        *FACT_KEY, "renewable_pct"
    )
    sort_key = F.struct(
        F.isnull("renewable_pct"), F.negative("renewable_pct"), "country_name"
    )
    return with_ranks(df, YEAR_KEYS, {"position": sort_key}).select(
        *YEAR_KEYS, "position", "country_name", "renewable_pct"
    )


def many_plants_low_renewables(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's countries with the lowest rank sum for most power plants and lowest renewable share."""
    metric_columns = ["power_facility_count", "renewable_pct"]
    df = facts.filter(
        all_not_null("renewable_pct") & (F.col("power_facility_count") > 0)
    ).select(*FACT_KEY, *metric_columns)
    sort_keys = {
        "plants_rank": F.negative("power_facility_count"),
        "renewables_rank": F.col("renewable_pct"),
    }
    rank_sum = F.col("plants_rank") + F.col("renewables_rank")
    top_countries = top_per_group(
        with_ranks(df, YEAR_KEYS, sort_keys),
        YEAR_KEYS,
        [rank_sum, "country_name"],
        top_n,
    )
    return top_countries.select(
        *YEAR_KEYS, "position", "country_name", *metric_columns, *sort_keys
    )


def carbon_intensity(facts: DataFrame) -> DataFrame:
    """Compute tonnes per million USD of GDP and rank the most carbon-intensive economy first."""
    intensity = F.try_divide(TOTAL_COLUMN, "gdp_usd")
    df = facts.filter(F.col("gdp_usd") > 0).select(
        *FACT_KEY, intensity.alias("intensity")
    )
    ranked = with_ranks(df, YEAR_KEYS, {"intensity_rank": F.negative("intensity")})
    return ranked.select(
        *FACT_KEY,
        (F.col("intensity") * 1e12).alias("tonnes_per_million_usd"),
        "intensity_rank"
    )


def populous_low_emitters(facts: DataFrame) -> DataFrame:
    """Return each year's countries that have below-median per-capita CO2 and a top-quartile population."""
    df = facts.filter(all_not_null("co2_per_capita", "population")).select(
        *FACT_KEY, "co2_per_capita", "population", TOTAL_COLUMN
    )
    percentiles = {
        "median_per_capita": ("co2_per_capita", 0.5),
        "population_p75": ("population", 0.75),
    }
    return with_percentiles(df, YEAR_KEYS, percentiles).filter(
        (F.col("co2_per_capita") < F.col("median_per_capita"))
        & (F.col("population") >= F.col("population_p75"))
    )


def greenhouse_gas_mix(indicators: DataFrame) -> DataFrame:
    """Rank countries by combined CO2, methane and nitrous oxide emissions, and by CO2 alone.

    Expects the staged emission indicators, whose values are already in CO2-equivalent.
    """
    co2, methane, nitrous_oxide = gas_columns = (
        "co2_kt",
        "methane_kt",
        "nitrous_oxide_kt",
    )
    total = F.round(F.col(co2) + F.col(methane) + F.col(nitrous_oxide), 6)
    df = indicators.filter(
        all_not_null(*gas_columns) & ~F.col("region_name").eqNullSafe(AGGREGATES_REGION)
    ).select(
        "country_name",
        "observation_year",
        co2,
        total.alias("total_mtco2e"),
        F.try_divide(100 * (F.col(methane) + F.col(nitrous_oxide)), total).alias(
            "non_co2_pct"
        ),
    )
    sort_keys = {"ghg_rank": F.negative("total_mtco2e"), "co2_rank": F.negative(co2)}
    return with_ranks(df, ["observation_year"], sort_keys).drop(co2)
