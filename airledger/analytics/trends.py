"""Country-level trends and year-over-year changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.statistics import mean, slope
from airledger.functions.values import all_not_null
from airledger.operators.ranking import top_per_group, with_percentiles
from airledger.plans.facts import FACT_KEY, TOTAL_COLUMN


def previous_year_value(column: str) -> Column:
    """Return the country's value for the previous year, or null if that year is missing."""
    country_window = Window.partitionBy("country_name").orderBy("emission_year")
    is_consecutive_year = F.lag("emission_year").over(country_window) + 1 == F.col(
        "emission_year"
    )
    return F.when(is_consecutive_year, F.lag(column).over(country_window))


def yearly_change(column: str) -> Column:
    """Return the country's year-over-year change in ``column``."""
    return F.col(column) - previous_year_value(column)


def emissions_trend(totals: DataFrame, flat_tolerance: float = 0.01) -> DataFrame:
    """Classify each country's slope (Mt/year) as ``up``, ``down``, or ``flat`` if within ``flat_tolerance`` times its mean."""
    trends = totals.groupBy("country_name").agg(
        F.count("*").alias("year_count"),
        F.min("emission_year").alias("first_year"),
        F.max("emission_year").alias("last_year"),
        mean(TOTAL_COLUMN).alias("mean_mtco2"),
        slope(TOTAL_COLUMN, "emission_year").alias("slope"),
    )
    annual_slope = F.col("slope")
    is_flat = F.abs(annual_slope) <= flat_tolerance * F.abs("mean_mtco2")
    return trends.withColumn(
        "trend",
        F.when(is_flat, "flat")
        .when(annual_slope > 0, "up")
        .when(annual_slope < 0, "down"),
    )


def renewables_gap(facts: DataFrame) -> DataFrame:
    """Compute the gap in mean renewable share (high income minus low income) and its year-over-year change."""
    income_levels = {"high_income_pct": "High income", "low_income_pct": "Low income"}
    income_level = F.col("income_level")
    annual_gaps = (
        facts.filter(
            all_not_null("renewable_pct") & income_level.isin(*income_levels.values())
        )
        .groupBy("emission_year")
        .agg(
            *(
                F.avg(F.when(income_level == label, F.col("renewable_pct"))).alias(name)
                for name, label in income_levels.items()
            )
        )
        .withColumn("gap", F.col("high_income_pct") - F.col("low_income_pct"))
    )
    previous_gaps = annual_gaps.select(
        (F.col("emission_year") + 1).alias("emission_year"),
        F.col("gap").alias("earlier_gap"),
    )
    joined = annual_gaps.join(previous_gaps, "emission_year", "left")
    return joined.select(
        *annual_gaps.columns, (F.col("gap") - F.col("earlier_gap")).alias("gap_change")
    )


def per_capita_changes(facts: DataFrame) -> DataFrame:
    """Compute year-over-year changes in per-capita CO2, rounded to 6 decimals so floating-point error does not break ties."""
    lagged = facts.filter(all_not_null("co2_per_capita")).select(
        *FACT_KEY,
        "co2_per_capita",
        previous_year_value("co2_per_capita").alias("previous_per_capita"),
    )
    yoy_change = F.round(F.col("co2_per_capita") - F.col("previous_per_capita"), 6)
    return lagged.filter(all_not_null("previous_per_capita")).withColumn(
        "yoy_change", yoy_change
    )


def steepest_rises(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest increases in per-capita CO2 for each year."""
    increases = per_capita_changes(facts).filter(F.col("yoy_change") > 0)
    return top_per_group(
        increases, ["emission_year"], [F.desc("yoy_change"), "country_name"], top_n
    ).select(
        "emission_year",
        "position",
        "country_name",
        "co2_per_capita",
        "previous_per_capita",
        "yoy_change",
    )


def anomalies(facts: DataFrame, tail_fraction: float = 0.05) -> DataFrame:
    """Return per-capita CO2 changes in either tail of the overall distribution. Thresholds are inclusive."""
    changes = per_capita_changes(facts).select(*FACT_KEY, "yoy_change")
    changes = with_percentiles(
        changes,
        [],
        {
            "low": ("yoy_change", tail_fraction),
            "high": ("yoy_change", 1 - tail_fraction),
        },
    )
    lower_threshold = F.round("low", 9)
    upper_threshold = F.round("high", 9)
    is_lower_tail = F.col("yoy_change") <= lower_threshold
    return changes.filter(
        is_lower_tail | (F.col("yoy_change") >= upper_threshold)
    ).select(
        *FACT_KEY,
        "yoy_change",
        F.when(is_lower_tail, "low").otherwise("high").alias("tail"),
        F.when(is_lower_tail, lower_threshold)
        .otherwise(upper_threshold)
        .alias("threshold"),
    )


def decoupling_years(facts: DataFrame) -> DataFrame:
    """Return the years in which a country's GDP increased and its total emissions did not."""
    changes = facts.filter(all_not_null("gdp_usd")).select(
        *FACT_KEY,
        yearly_change("gdp_usd").alias("gdp_change_usd"),
        yearly_change(TOTAL_COLUMN).alias("emissions_change_mtco2"),
    )
    return changes.filter(
        (F.col("gdp_change_usd") > 0) & (F.col("emissions_change_mtco2") <= 0)
    )


def compare_countries(totals: DataFrame, countries: Sequence[str | None]) -> DataFrame:
    """Compare two countries' total emissions for every year in which either has data."""
    country_a, country_b = (F.lit(name).cast("string") for name in countries)
    name = F.col("country_name")
    return (
        totals.filter(name.isin(country_a, country_b))
        .groupBy("emission_year")
        .agg(
            country_a.alias("country_a"),
            country_b.alias("country_b"),
            F.max(F.when(name == country_a, F.col(TOTAL_COLUMN))).alias("total_a"),
            F.max(F.when(name == country_b, F.col(TOTAL_COLUMN))).alias("total_b"),
        )
        .withColumn("difference", F.col("total_a") - F.col("total_b"))
    )
