"""Peer-group comparisons of countries by region, income level and climate profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.statistics import mean, spread
from airledger.functions.values import all_not_null
from airledger.operators.joins import with_group_aggregates
from airledger.operators.kmeans import assign_clusters
from airledger.operators.ranking import top_per_group
from airledger.plans.facts import FACT_KEY, SECTOR_TONNES_COLUMNS, TOTAL_COLUMN

REGION_YEAR_KEYS = ["region_name", "emission_year"]
INCOME_YEAR_KEYS = ["income_level", "emission_year"]


def region_averages(facts: DataFrame) -> DataFrame:
    """Compute mean GDP and population per region and year. Each mean ignores nulls independently."""
    return (
        facts.filter(all_not_null("region_name"))
        .groupBy(*REGION_YEAR_KEYS)
        .agg(
            F.count("*").alias("country_count"),
            F.avg("gdp_usd").alias("avg_gdp_usd"),
            F.avg("population").alias("avg_population"),
        )
    )


def income_tier_per_capita(facts: DataFrame) -> DataFrame:
    """Compute the unweighted mean of per-capita CO2 across countries for each income level and year."""
    return (
        facts.filter(all_not_null("income_level", "co2_per_capita"))
        .groupBy(*INCOME_YEAR_KEYS)
        .agg(
            F.count("*").alias("country_count"),
            F.avg("co2_per_capita").alias("avg_co2_per_capita"),
        )
    )


def regional_outlier(facts: DataFrame) -> DataFrame:
    """Return the country whose renewable share deviates most from the mean, in either direction, per region and year."""
    df = facts.filter(all_not_null("region_name", "renewable_pct")).select(
        *REGION_YEAR_KEYS, "country_name", "renewable_pct"
    )
    df = with_group_aggregates(df, REGION_YEAR_KEYS, region_mean=mean("renewable_pct"))
    df = df.withColumn("deviation", F.col("renewable_pct") - F.col("region_mean"))
    return top_per_group(
        df, REGION_YEAR_KEYS, [F.round(F.abs("deviation"), 6).desc(), "country_name"], 1
    ).drop("position")


def z_scores(facts: DataFrame, threshold: float = 2) -> DataFrame:
    """Compute per-capita CO2 z-scores within each income level and year, flagging outliers beyond ``threshold``."""
    df = facts.filter(all_not_null("income_level", "co2_per_capita")).select(
        *FACT_KEY, "income_level", "co2_per_capita"
    )
    peer_stats = with_group_aggregates(
        df,
        INCOME_YEAR_KEYS,
        peer_mean=mean("co2_per_capita"),
        peer_spread=spread("co2_per_capita"),
    )
    z_score = F.try_divide(F.col("co2_per_capita") - F.col("peer_mean"), "peer_spread")
    is_outlier = F.coalesce(F.abs(z_score) > threshold, F.lit(False))
    return peer_stats.select(
        *df.columns, z_score.alias("z_score"), is_outlier.alias("is_outlier")
    )


def climate_clusters(
    facts: DataFrame, year: int | None, num_clusters: int = 4
) -> DataFrame:
    """Cluster one year's countries with k-means on per-capita CO2, renewable share, GDP and sector shares."""
    indicator_columns = ["co2_per_capita", "renewable_pct", "gdp_usd"]
    sector_shares = [
        F.try_divide(F.zeroifnull(column), TOTAL_COLUMN).alias(sector)
        for sector, column in SECTOR_TONNES_COLUMNS.items()
    ]
    countries = facts.filter(
        (F.col("emission_year") == year)
        & all_not_null(*indicator_columns)
        & (F.col(TOTAL_COLUMN) > 0)
    )
    features = countries.select(
        "country_name", "income_level", *indicator_columns, *sector_shares
    )
    clustered = assign_clusters(
        features,
        "country_name",
        [*indicator_columns, *SECTOR_TONNES_COLUMNS],
        num_clusters,
    )
    return clustered.select(
        "country_name", "income_level", "cluster_id", "cluster_size", "distance"
    )


def clusters_by_income(clustered: DataFrame) -> DataFrame:
    """Count countries per cluster and income level to show how well the two groupings align."""
    return clustered.groupBy("cluster_id", "income_level").agg(
        F.count("*").alias("country_count")
    )
