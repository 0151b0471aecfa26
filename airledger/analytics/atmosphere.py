"""Validate reported inventories against atmospheric sensor measurements.

Converting concentrations to tonnes requires a transport model. Without one, countries can be screened
against each other: concentration is regressed, across countries, on log reported tonnes and on the
weather during the measurements. A country whose concentration is far above the value predicted from its
inventory may be under-reporting. This flags countries for review; it does not estimate emissions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.weather import country_months
from airledger.functions.periods import emission_year, month_start
from airledger.functions.statistics import correlation, spread
from airledger.functions.units import to_tonnes
from airledger.functions.values import all_not_null, map_lookup
from airledger.operators.joins import (
    skew_aware_join,
    size_aware_join,
    with_group_aggregates,
)
from airledger.operators.keyed import deduplicate_by_key
from airledger.operators.regression import fit_least_squares, leverage
from airledger.sources.scratch import checkpoint
from airledger.sources.tables import RawTables
from airledger.streaming.readings import filter_valid_readings

# The reported gas that each pollutant is a proxy for. NO2 and PM2.5 are combustion by-products.
POLLUTANT_TO_GAS = {"co2": "co2", "ch4": "ch4", "no2": "co2", "pm25": "co2"}

# A fit is used only if it has at least this many more countries than terms.
MIN_DEGREES_OF_FREEDOM = 3

_EPSILON = 1e-9

_PREDICTORS = ["log_tonnes", "warmth", "wetness"]
_WEATHER_COLUMNS = ["temperature_k", "precipitation_m"]
_COUNTRY_GAS_KEYS = ["iso3_country", "gas"]


def validate_inventories(
    raw: RawTables, weather_cells: DataFrame, z_threshold: float = 2
) -> DataFrame:
    """Return one row per country and measured pollutant, with the expected concentration and a ``verdict``.

    Each country is compared with a leave-one-out fit, so that it cannot mask its own deviation. ``z_score`` is
    that deviation as a normal score with the same tail probability, accounting for the number of countries.
    ``z_threshold`` is corrected for multiple comparisons within each pollutant, so that testing many countries gives
    no more false positives than testing one. Beyond it the verdict is ``above_inventory`` or ``below_inventory``.

    An unflagged country is ``consistent`` only if twice the expected concentration would have been flagged, and
    otherwise ``inconclusive``, or ``no_inventory``. ``inventory_correlation`` measures the overall agreement between
    inventories and measurements for the pollutant, which indicates how reliable a verdict is.
    """
    weather = _monthly_weather_by_iso3(weather_cells, raw["indicator_emissions"])
    measurements = checkpoint(_aggregate_measurements(raw["sensor_readings"], weather))
    countries = _with_predictors(_with_inventory(measurements, raw["sector_country"]))
    fits = fit_least_squares(
        countries, "mean_concentration", _PREDICTORS, ["pollutant"]
    )

    expected = F.col("expected_concentration")
    z_score = F.col("z_score")
    adjusted_threshold = F.sqrt(z_threshold**2 + 2 * F.log("row_count"))
    verdict = (
        F.when(F.isnull("log_tonnes"), "no_inventory")
        .when(z_score > adjusted_threshold, "above_inventory")
        .when(z_score < -adjusted_threshold, "below_inventory")
        .when(_t_to_z_score(expected) > adjusted_threshold, "consistent")
        .otherwise("inconclusive")
    )
    return (
        _with_leave_one_out_fit(
            checkpoint(skew_aware_join(countries, fits, ["pollutant"]))
        )
        .withColumn("z_score", _t_to_z_score(F.col("mean_concentration") - expected))
        .select(
            "iso3_country",
            "pollutant",
            "sensor_count",
            "reading_count",
            "mean_concentration",
            *_WEATHER_COLUMNS,
            "gas",
            "inventory_year",
            "reported_tonnes",
            "expected_concentration",
            "z_score",
            verdict.alias("verdict"),
            F.col("row_count").alias("countries_compared"),
            "inventory_correlation",
        )
    )


def _monthly_weather_by_iso3(
    weather_cells: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return monthly weather keyed by the ISO3 country codes used in sensor readings."""
    codes = indicators.filter(F.col("iso3_code") != "")
    iso_lookup = codes.select(
        F.lower("iso2_code").alias("country"), F.col("iso3_code").alias("iso3_country")
    ).distinct()
    monthly = skew_aware_join(
        iso_lookup, country_months(weather_cells), ["country"], "inner"
    )
    return monthly.groupBy("iso3_country", "month_start").agg(
        *(F.avg(name).alias(name) for name in _WEATHER_COLUMNS)
    )


def _aggregate_measurements(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean concentration and weather by country and pollutant.

    Sensor-months are weighted equally, so that high-frequency sensors do not dominate the mean.
    """
    sensor_month_keys = ["iso3_country", "pollutant", "sensor_id", "month_start"]
    monthly = (
        filter_valid_readings(readings)
        .withColumn("month_start", month_start("event_time"))
        .select(*sensor_month_keys, "reading_id", "concentration")
        .distinct()
        .groupBy(*sensor_month_keys)
        .agg(
            F.count("*").alias("readings"),
            F.avg("concentration").alias("concentration"),
        )
    )
    return (
        skew_aware_join(monthly, weather, ["iso3_country", "month_start"])
        .groupBy("iso3_country", "pollutant")
        .agg(
            map_lookup(F.col("pollutant"), POLLUTANT_TO_GAS).alias("gas"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.sum("readings").alias("reading_count"),
            F.avg("concentration").alias("mean_concentration"),
            F.year(F.max("month_start")).alias("measured_year"),
            *(F.avg(name).alias(name) for name in _WEATHER_COLUMNS),
        )
    )


def _with_inventory(measurements: DataFrame, inventory: DataFrame) -> DataFrame:
    """As-of join the matching gas's reported tonnes from the latest inventory up to the measurement year."""
    # Few countries have sensors, so filter out the rest before any shuffle.
    matched = size_aware_join(
        inventory,
        measurements.select(*_COUNTRY_GAS_KEYS),
        _COUNTRY_GAS_KEYS,
        "left_semi",
    )
    dedup_keys = [*_COUNTRY_GAS_KEYS, "sector", "subsector", "start_time"]
    tonnes = to_tonnes(
        F.col("emissions_quantity"), F.col("emissions_quantity_units")
    ).alias("tonnes")
    country_gas_window = Window.partitionBy(*_COUNTRY_GAS_KEYS).orderBy(
        "inventory_year"
    )
    yearly = (
        deduplicate_by_key(
            matched.select(*dedup_keys, "modified_date", tonnes),
            dedup_keys,
            ["modified_date"],
        )
        .filter(all_not_null("start_time", "tonnes"))
        .groupBy(*_COUNTRY_GAS_KEYS, emission_year().alias("inventory_year"))
        .agg(F.sum("tonnes").alias("reported_tonnes"))
        .withColumn("next_year", F.lead("inventory_year").over(country_gas_window))
        .withColumnsRenamed(
            {"iso3_country": "inventory_country", "gas": "inventory_gas"}
        )
    )
    join_condition = [
        F.col("inventory_country") == F.col("iso3_country"),
        F.col("inventory_gas") == F.col("gas"),
        F.col("inventory_year") <= F.col("measured_year"),
        F.isnull("next_year") | (F.col("measured_year") < F.col("next_year")),
    ]
    return measurements.join(yearly, join_condition, "left").select(
        *measurements.columns, "inventory_year", "reported_tonnes"
    )


def _with_predictors(countries: DataFrame) -> DataFrame:
    """Add the regression predictors and per-pollutant statistics. Missing weather is imputed with the mean."""
    sample_concentration = F.when(
        all_not_null("log_tonnes"), F.col("mean_concentration")
    )
    return with_group_aggregates(
        countries.withColumn("log_tonnes", F.log10("reported_tonnes")),
        ["pollutant"],
        usual_temperature=F.avg("temperature_k"),
        usual_precipitation=F.avg("precipitation_m"),
        scatter=spread(sample_concentration),
        inventory_correlation=correlation("log_tonnes", sample_concentration),
    ).withColumns(
        {
            "warmth": F.zeroifnull(F.col("temperature_k") - F.col("usual_temperature")),
            "wetness": F.zeroifnull(
                F.col("precipitation_m") - F.col("usual_precipitation")
            ),
        }
    )


def _with_leave_one_out_fit(countries: DataFrame) -> DataFrame:
    """Add each country's leave-one-out prediction, its ``standard_error`` and degrees of freedom (``freedom``).

    All are derived from the full fit and the country's leverage. The prediction and standard error are null if there
    are too few degrees of freedom, there is no residual variance, or a term is determined by this country alone.
    """
    count = F.col("row_count")
    one_minus_leverage = F.col("own_share")
    residual = F.col("residual")
    effects = [
        F.zeroifnull(F.col("terms.coefficient")[i]) * F.col(name)
        for i, name in enumerate(_PREDICTORS)
    ]
    countries = countries.withColumns(
        {
            "residual": F.col("mean_concentration") - F.col("intercept") - sum(effects),
            "own_share": 1 - leverage(_PREDICTORS),
            "freedom": count - 2 - F.size(F.array_compact("terms.coefficient")),
        }
    )
    unexplained_ratio = 1 - F.col("r_squared")
    dof = F.col("freedom")
    is_testable = (
        (dof + 1 >= MIN_DEGREES_OF_FREEDOM)
        & (unexplained_ratio > _EPSILON)
        & (one_minus_leverage > _EPSILON)
    )
    rss = unexplained_ratio * (count - 1) * F.col("scatter") ** 2
    leave_one_out_rss = F.greatest(
        rss - F.try_divide(residual**2, one_minus_leverage), rss * _EPSILON
    )
    expected = F.col("mean_concentration") - F.try_divide(residual, one_minus_leverage)
    return countries.withColumns(
        {
            "expected_concentration": F.when(is_testable, expected),
            "standard_error": F.when(
                is_testable,
                F.sqrt(F.try_divide(leave_one_out_rss, dof * one_minus_leverage)),
            ),
        }
    )


def _t_to_z_score(deviation: Column) -> Column:
    """Convert a deviation's t-statistic to a z-score of equal tail probability (Wallace's 1959 approximation)."""
    t = F.try_divide(deviation, "standard_error")
    dof = F.col("freedom")
    return (
        F.signum(t)
        * (8 * dof + 1)
        / (8 * dof + 3)
        * F.sqrt(dof * F.log1p(F.try_divide(t * t, dof)))
    )
