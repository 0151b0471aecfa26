"""Country-level weather aggregates and the effect of weather on emissions.

``grid_cells`` holds rows of the weather table. A country's weather is aggregated over its entire
bounding box; no border mask is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.trends import yearly_change
from airledger.functions.periods import is_monthly_period, month_start
from airledger.functions.statistics import correlation, mean, slope, weighted_mean
from airledger.functions.values import all_not_null
from airledger.operators.joins import skew_aware_join
from airledger.plans.facts import FACT_KEY, TOTAL_COLUMN

GRID_STEP_DEGREES = 0.25
ZERO_CELSIUS_K = 273.15

# Minimum number of years and temperature range (in kelvin) required to fit a country's temperature sensitivity.
MIN_YEARS = 3
MIN_TEMPERATURE_RANGE = 1e-6


def country_months(grid_cells: DataFrame) -> DataFrame:
    """Compute area-weighted monthly means per bounding box, and the temperature anomaly against the calendar-month mean."""
    monthly_means = grid_cells.groupBy(
        "country", month_start("time").alias("month_start")
    ).agg(
        F.count("*").alias("cell_count"),
        _area_weighted_mean(F.col("temperature_2m")).alias("temperature_k"),
        _area_weighted_mean(F.col("total_precipitation")).alias("precipitation_m"),
    )
    baseline = mean(
        "temperature_k", Window.partitionBy("country", F.month("month_start"))
    )
    return monthly_means.withColumn(
        "temperature_anomaly", F.col("temperature_k") - baseline
    )


def yearly_means(
    grid_cells: DataFrame, indicators: DataFrame, metric: str = "temperature_k"
) -> DataFrame:
    """Average a :func:`country_months` metric by country name and year, keeping only years with all twelve months.

    Bounding boxes are keyed by two-letter country code; a raw indicator table maps the codes to names.
    """
    annual_means = (
        country_months(grid_cells)
        .groupBy(
            F.col("country").alias("box"), F.year("month_start").alias("emission_year")
        )
        .agg(F.avg(metric).alias(metric), F.count(metric).alias("months"))
        .filter(F.col("months") == 12)
    )
    country_lookup = indicators.select(
        F.col("country").alias("country_name"),
        F.col("year").alias("emission_year"),
        F.lower("iso2_code").alias("box"),
    )
    return skew_aware_join(
        country_lookup, annual_means, ["box", "emission_year"], "inner"
    ).select(*FACT_KEY, metric)


def degree_days(grid_cells: DataFrame, base_celsius: float = 18) -> DataFrame:
    """Compute heating and cooling degree days per bounding box for each complete year.

    Each cell is compared with the base temperature before averaging, so cold and warm areas do not cancel
    out. Monthly means smooth out daily extremes, so both results are lower bounds.
    """
    degrees_above_base = F.col("temperature_2m") - (base_celsius + ZERO_CELSIUS_K)
    deltas = {
        "heating_degree_days": -degrees_above_base,
        "cooling_degree_days": degrees_above_base,
    }
    monthly = grid_cells.filter(all_not_null("temperature_2m")).groupBy(
        "country", month_start("time").alias("month_start")
    )
    monthly = monthly.agg(
        *(
            _area_weighted_mean(F.greatest(delta, F.lit(0.0))).alias(name)
            for name, delta in deltas.items()
        )
    )
    days_in_month = F.day(F.last_day("month_start"))
    return (
        monthly.groupBy("country", F.year("month_start").alias("year"))
        .agg(
            F.count("*").alias("months"),
            *(F.sum(days_in_month * F.col(name)).alias(name) for name in deltas)
        )
        .filter(F.col("months") == 12)
        .drop("months")
    )


def renewables_vs_rainfall(facts: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Estimate the sensitivity of each country's renewable share to rainfall, an effect expected from hydropower.

    Uses year-over-year changes rather than levels, so steady capacity growth is not attributed to rainfall.
    """
    share_column = "share_change"
    rain_column = "rain_change"
    changes = facts.join(precipitation, FACT_KEY).select(
        "country_name",
        yearly_change("renewable_pct").alias(share_column),
        (1000 * yearly_change("precipitation_m")).alias(rain_column),
    )
    return (
        changes.filter(all_not_null(share_column, rain_column))
        .groupBy("country_name")
        .agg(
            F.count("*").alias("change_count"),
            slope(share_column, rain_column).alias("points_per_daily_mm"),
            correlation(share_column, rain_column).alias("correlation"),
        )
    )


def temperature_sensitivity(temperature: Column, outcome: Column) -> Column:
    """Return the country's least-squares slope of ``outcome`` per kelvin, or null if there is insufficient data."""
    country_window = Window.partitionBy("country_name")
    temperature_range = F.max(temperature).over(country_window) - F.min(
        temperature
    ).over(country_window)
    has_enough_data = (F.count(temperature).over(country_window) >= MIN_YEARS) & (
        temperature_range >= MIN_TEMPERATURE_RANGE
    )
    return F.when(has_enough_data, slope(outcome, temperature, country_window))


def weather_adjusted(totals: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Normalize annual emissions to each country's mean temperature, preserving the country's sum across years."""
    temperature = F.col("temperature_k")
    temperature_anomaly = temperature - mean(
        temperature, Window.partitionBy("country_name")
    )
    return (
        totals.join(temperatures, FACT_KEY)
        .withColumn("slope", temperature_sensitivity(temperature, F.col(TOTAL_COLUMN)))
        .withColumn(
            "adjusted_mtco2", F.col(TOTAL_COLUMN) - F.col("slope") * temperature_anomaly
        )
    )


def plant_sensitivity(
    plants: DataFrame, grid_cells: DataFrame, gas: str = "co2"
) -> DataFrame:
    """Estimate the sensitivity of each plant's monthly emissions to the temperature of its grid cell.

    Plant coordinates are snapped to the nearest grid point, which turns the spatial join into an equi-join.
    """
    join_keys = ["latitude", "longitude", "month"]
    temperatures = (
        grid_cells.withColumn("month", month_start("time"))
        .filter(all_not_null("temperature_2m"))
        .groupBy(*join_keys)
        .agg(F.max("temperature_2m").alias("temperature"))
    )
    monthly_emissions = plants.filter(
        (F.col("gas") == gas)
        & all_not_null("source_id", "lat", "lon", "emissions_quantity")
        & is_monthly_period()
    ).select(
        "source_id",
        "emissions_quantity",
        _snap_to_grid("lat").alias("latitude"),
        _snap_to_grid("lon").alias("longitude"),
        month_start("start_time").alias("month"),
    )
    return (
        skew_aware_join(monthly_emissions, temperatures, join_keys, "inner")
        .groupBy("source_id")
        .agg(
            F.count("*").alias("observation_count"),
            F.avg("temperature").alias("mean_temperature_k"),
            slope("emissions_quantity", "temperature").alias("tonnes_per_kelvin"),
            correlation("emissions_quantity", "temperature").alias("correlation"),
        )
    )


def _area_weighted_mean(value: Column) -> Column:
    """Return the mean weighted by the cosine of latitude, since grid cell area shrinks towards the poles."""
    return weighted_mean(value, F.cos(F.radians("latitude")))


def _snap_to_grid(coordinate_column: str) -> Column:
    """Round a coordinate to the nearest grid line. Ties round towards positive infinity, even for negative values."""
    half_steps = F.floor(F.col(coordinate_column) / (GRID_STEP_DEGREES / 2))
    return F.ceil(half_steps / 2) * GRID_STEP_DEGREES
