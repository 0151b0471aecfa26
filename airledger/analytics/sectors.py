"""Emissions breakdowns by sector.

Sector emissions and national totals come from different datasets, so shares may not sum to 100%.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.statistics import correlation
from airledger.functions.units import (
    TONNES_PER_MEGATONNE,
    WARMING_POTENTIALS,
    share_pct,
)
from airledger.functions.values import all_not_null
from airledger.operators.joins import with_group_aggregates
from airledger.plans.facts import FACT_KEY, SECTOR_TONNES_COLUMNS, TOTAL_COLUMN


def sector_mix(facts: DataFrame) -> DataFrame:
    """Unpivot to one row per country, year and reported sector, with the sector's share of total emissions."""
    return (
        facts.withColumnsRenamed(
            {column: sector for sector, column in SECTOR_TONNES_COLUMNS.items()}
        )
        .unpivot(
            [*FACT_KEY, TOTAL_COLUMN],
            list(SECTOR_TONNES_COLUMNS),
            "sector",
            "emission_tonnes",
        )
        .filter(all_not_null("emission_tonnes"))
        .withColumn(
            "share_pct", share_pct(F.col("emission_tonnes"), F.col(TOTAL_COLUMN))
        )
        .drop(TOTAL_COLUMN)
    )


def dominant_sector(facts: DataFrame) -> DataFrame:
    """Return the largest sector per country and year, comparing to the nearest kilogram and breaking ties by sector name."""
    candidates = [
        F.when(
            F.isnotnull(column),
            F.struct(
                F.negative(F.round(column, 3)).alias("order"),
                F.lit(sector).alias("sector"),
                F.col(column).alias("emission_tonnes"),
            ),
        )
        for sector, column in SECTOR_TONNES_COLUMNS.items()
    ]
    df = facts.dropna("all", subset=list(SECTOR_TONNES_COLUMNS.values())).withColumn(
        "largest", F.least(*candidates)
    )
    return df.select(
        *FACT_KEY,
        "largest.sector",
        "largest.emission_tonnes",
        "income_level",
        "region_name",
    )


def transport_vs_power(facts: DataFrame) -> DataFrame:
    """Compare transportation and power shares of emissions per region and year, using only countries that report both."""
    columns = SECTOR_TONNES_COLUMNS["transportation"], SECTOR_TONNES_COLUMNS["power"]
    transportation_tonnes, power_tonnes = map(F.sum, columns)
    return (
        facts.filter(all_not_null("region_name", *columns))
        .groupBy("region_name", "emission_year")
        .agg(
            F.count("*").alias("country_count"),
            share_pct(transportation_tonnes, F.sum(TOTAL_COLUMN)).alias(
                "transportation_share_pct"
            ),
            share_pct(power_tonnes, F.sum(TOTAL_COLUMN)).alias("power_share_pct"),
            F.when(transportation_tonnes > power_tonnes, "transportation")
            .otherwise("power")
            .alias("larger_sector"),
        )
    )


def agriculture_by_income(facts: DataFrame, threshold_pct: float = 25) -> DataFrame:
    """Compute the mean agriculture share and the fraction of countries above ``threshold_pct``, per income level and year."""
    tonnes_column = SECTOR_TONNES_COLUMNS["agriculture"]
    share = share_pct(F.col(tonnes_column), F.col(TOTAL_COLUMN))
    df = facts.filter(
        all_not_null("income_level", tonnes_column) & (F.col(TOTAL_COLUMN) != 0)
    )
    return df.groupBy("income_level", "emission_year").agg(
        F.count("*").alias("country_count"),
        F.avg(share).alias("avg_share_pct"),
        F.avg((share > threshold_pct).cast("int")).alias("heavy_fraction"),
    )


def tonnes_by_gas(inventory: DataFrame) -> DataFrame:
    """Pivot a staged sector inventory to one column of unweighted tonnes per gas, and count rows with other or null gases."""
    gas = F.col("gas")
    quantity = F.col("country_emission_tonnes")
    gas_totals = [
        F.sum(F.when(gas == name, quantity)).alias(f"{name}_tonnes")
        for name in WARMING_POTENTIALS
    ]
    other_row_count = F.count_if(gas.isNull() | ~gas.isin(*WARMING_POTENTIALS)).alias(
        "other_rows"
    )
    df = inventory.filter(all_not_null("emission_year"))
    return df.groupBy(F.col("iso3_country").alias("iso3"), "emission_year").agg(
        *gas_totals, other_row_count
    )


def waste_per_facility(facts: DataFrame) -> DataFrame:
    """Compute waste emissions per facility and each year's cross-country correlation of facility count with emissions."""
    tonnes_column = "waste_emission_tonnes"
    count_column = "waste_facility_count"
    df = facts.filter(all_not_null(tonnes_column) & (F.col(count_column) > 0))
    df = df.select(
        *FACT_KEY,
        tonnes_column,
        count_column,
        F.try_divide(tonnes_column, count_column).alias("tonnes_per_facility"),
    )
    return with_group_aggregates(
        df, ["emission_year"], year_correlation=correlation(count_column, tonnes_column)
    )


def reconciliation(facts: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Reconcile the sum of reported sectors with the national total, flagging relative differences above ``tolerance``."""
    sector_count = sum(
        F.isnotnull(column).cast("int") for column in SECTOR_TONNES_COLUMNS.values()
    )
    sector_tonnes = F.when(
        sector_count > 0, sum(map(F.zeroifnull, SECTOR_TONNES_COLUMNS.values()))
    )
    total_tonnes = F.col(TOTAL_COLUMN) * TONNES_PER_MEGATONNE
    return facts.select(
        *FACT_KEY,
        sector_count.alias("sectors_present"),
        sector_tonnes.alias("sector_tonnes"),
        total_tonnes.alias("total_tonnes"),
        (sector_tonnes - total_tonnes).alias("gap_tonnes"),
        F.try_divide(sector_tonnes, total_tonnes).alias("ratio"),
        (F.abs(sector_tonnes - total_tonnes) > tolerance * F.abs(total_tonnes)).alias(
            "flagged"
        ),
    )
