"""Correlation and regression analyses of emissions, and reconciliation against a second source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.statistics import correlation, slope, t_statistic
from airledger.functions.values import all_not_null
from airledger.operators.regression import fit_least_squares
from airledger.plans.facts import TOTAL_COLUMN


def gdp_correlation(facts: DataFrame) -> DataFrame:
    """Correlate GDP with total emissions across countries for each year."""
    return _correlate_by_year(facts, "gdp_usd", TOTAL_COLUMN)


def owners_vs_renewables(facts: DataFrame) -> DataFrame:
    """Correlate power plant owner count with renewable share across countries for each year."""
    avg_owner_count = F.avg("power_owner_count").alias("avg_owner_count")
    return _correlate_by_year(
        facts, "power_owner_count", "renewable_pct", avg_owner_count
    )


def renewables_significance(facts: DataFrame) -> DataFrame:
    """Correlate renewable share with per-capita CO2 by year. An absolute t-statistic above about 2 is significant."""
    correlations = _correlate_by_year(facts, "renewable_pct", "co2_per_capita")
    return correlations.withColumn(
        "t_statistic", t_statistic(F.col("correlation"), F.col("country_count"))
    )


def power_vs_renewables(facts: DataFrame) -> DataFrame:
    """Compute each country's slope (tonnes per percentage point) and correlation of power emissions against renewable share."""
    columns = "power_emission_tonnes", "renewable_pct"
    return (
        facts.filter(all_not_null(*columns))
        .groupBy("country_name")
        .agg(
            F.count("*").alias("year_count"),
            slope(*columns).alias("slope"),
            correlation(*columns).alias("correlation"),
        )
    )


def emissions_regression(
    facts: DataFrame,
    predictors: Sequence[str] = ("population", "gdp_usd", "renewable_pct"),
) -> DataFrame:
    """Fit total emissions by least squares and return one row per term, ranked by absolute standardized coefficient.

    The result is empty if total emissions are constant or the fit has no unique solution.
    """
    fit = fit_least_squares(facts, TOTAL_COLUMN, predictors)
    is_valid_fit = all_not_null("r_squared") & F.forall(
        "terms", lambda term: term["coefficient"].isNotNull()
    )
    intercept = F.struct(
        F.lit("intercept").alias("term"),
        F.col("intercept").alias("coefficient"),
        F.lit(None).cast("double").alias("standardized"),
    )
    higher_ranked_terms = F.filter(
        "terms", lambda term: F.abs(term["standardized"]) > F.abs("standardized")
    )
    return fit.select(
        "*", F.inline(F.when(is_valid_fit, F.concat(F.array(intercept), "terms")))
    ).select(
        "term",
        "coefficient",
        "standardized",
        F.when(all_not_null("standardized"), 1 + F.size(higher_ranked_terms)).alias(
            "importance_rank"
        ),
        "r_squared",
        F.col("row_count").alias("fact_count"),
    )


def source_discrepancy(facts: DataFrame) -> DataFrame:
    """Compare each country's total emissions with the independent CO2 indicator. Both are in megatonnes."""
    abs_diff = F.abs(F.col("wb_co2_kt") - F.col(TOTAL_COLUMN))
    return (
        facts.filter(all_not_null("wb_co2_kt"))
        .groupBy("country_name")
        .agg(
            F.count("*").alias("year_count"),
            F.avg(abs_diff).alias("mean_absolute_gap"),
            F.max(abs_diff).alias("max_absolute_gap"),
            F.try_divide(F.sum("wb_co2_kt"), F.sum(TOTAL_COLUMN)).alias("ratio"),
        )
    )


def _correlate_by_year(
    facts: DataFrame, x: str, y: str, *extra_aggregates: Column
) -> DataFrame:
    return (
        facts.filter(all_not_null(x, y))
        .groupBy("emission_year")
        .agg(
            F.count("*").alias("country_count"),
            *extra_aggregates,
            correlation(x, y).alias("correlation")
        )
    )
