"""Seasonality and monthly breakdowns of emissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year, is_monthly_period
from airledger.functions.units import to_tonnes
from airledger.functions.values import all_not_null
from airledger.operators.keyed import deduplicate_by_key


def seasonal_profile(sources: DataFrame) -> DataFrame:
    """Compute mean tonnes by calendar month. A ``seasonal_index`` of 1.2 is 20% above the mean across all months."""
    series_keys = ["iso3_country", "sector", "gas"]
    monthly_totals = (
        sources.filter(
            all_not_null("iso3_country", "gas", "emissions_quantity")
            & is_monthly_period()
        )
        .groupBy(*series_keys, F.month("start_time").alias("month_of_year"))
        .agg(
            F.count("*").alias("row_count"), F.sum("emissions_quantity").alias("tonnes")
        )
    )
    series_window = Window.partitionBy(*series_keys)
    overall_mean = F.sum("tonnes").over(series_window) / F.sum("row_count").over(
        series_window
    )
    monthly_mean = F.col("tonnes") / F.col("row_count")
    return monthly_totals.withColumns(
        {
            "mean_tonnes": monthly_mean,
            "seasonal_index": F.try_divide(monthly_mean, overall_mean),
        }
    ).drop("tonnes")


def monthly_inventory(
    inventory: DataFrame, sources: DataFrame, gas: str = "co2"
) -> DataFrame:
    """Allocate each country's annual sector emissions across twelve months, preserving the annual total.

    Inventory records are deduplicated to their latest version and converted to tonnes; those with unknown units are dropped.
    The allocation ``basis`` is ``facilities`` when facility-reported totals are positive in all twelve
    months of the year. Otherwise it is ``calendar``, which weights each month by its number of days.
    """
    join_keys = ["iso3_country", "sector", "emission_year"]
    row_filter = (F.col("gas") == gas) & all_not_null("iso3_country", "start_time")
    quantity = F.col("emissions_quantity")
    dedup_keys = [*join_keys[:2], "subsector", "start_time"]
    tonnes = to_tonnes(quantity, F.col("emissions_quantity_units"))
    latest_records = deduplicate_by_key(
        inventory.filter(row_filter).select(
            *dedup_keys, "modified_date", tonnes.alias("tonnes")
        ),
        dedup_keys,
    )
    annual_totals = (
        latest_records.filter(all_not_null("tonnes"))
        .groupBy(*join_keys[:2], emission_year())
        .agg(F.sum("tonnes").alias("tonnes"))
    )
    monthly_sums = [
        F.sum(F.when(F.month("start_time") == month, quantity))
        for month in range(1, 13)
    ]
    facility_weights = (
        sources.filter(row_filter & is_monthly_period())
        .groupBy(*join_keys[:2], emission_year())
        .agg(F.array(*monthly_sums).alias("pattern"))
        .filter(F.forall("pattern", lambda tonnes: tonnes > 0))
    )

    month_starts = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda month: F.make_date("emission_year", month, F.lit(1)),
    )
    weights = F.coalesce(
        "pattern",
        F.transform(
            month_starts, lambda start: F.day(F.last_day(start)).cast("double")
        ),
    )
    return (
        annual_totals.join(facility_weights, join_keys, "left")
        .withColumn(
            "all_weights",
            F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight),
        )
        .select(
            "*",
            F.inline(
                F.arrays_zip(month_starts.alias("month_start"), weights.alias("weight"))
            ),
        )
        .select(
            "iso3_country",
            "sector",
            "month_start",
            (F.col("tonnes") * F.col("weight") / F.col("all_weights")).alias(
                "emission_tonnes"
            ),
            F.when(F.isnull("pattern"), "calendar")
            .otherwise("facilities")
            .alias("basis"),
        )
    )
