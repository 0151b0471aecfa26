"""Linear forecasts of national emission totals, with backtesting."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.statistics import mean, slope
from airledger.plans.facts import TOTAL_COLUMN


def linear_forecast(totals: DataFrame, horizon_years: int = 5) -> DataFrame:
    """Extrapolate each country's least-squares trend ``horizon_years`` beyond its last observed year."""
    fits = totals.groupBy("country_name").agg(
        F.count("*").alias("year_count"),
        F.max("emission_year").alias("last_year"),
        _fit_line(F.col(TOTAL_COLUMN), F.col("emission_year")).alias("line"),
    )
    horizons = fits.filter(F.col("year_count") >= 2).withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_years)))
    )
    year = F.col("last_year") + F.col("horizon")
    return horizons.select(
        "country_name",
        year.alias("forecast_year"),
        "horizon",
        _predict_total(year).alias("forecast_mtco2"),
        "year_count",
    )


def backtest(totals: DataFrame, holdout_years: int = 5) -> DataFrame:
    """Compute forecast errors on each country's last ``holdout_years``, training on the earlier years."""
    country_window = Window.partitionBy("country_name")
    year = F.col("emission_year")
    is_train = year <= F.col("cutoff_year")
    error = F.when(~is_train, _predict_total(year) - F.col(TOTAL_COLUMN))
    return (
        totals.withColumn(
            "cutoff_year", F.max(year).over(country_window) - holdout_years
        )
        .withColumn(
            "line",
            _fit_line(
                F.when(is_train, F.col(TOTAL_COLUMN)),
                F.when(is_train, year),
                country_window,
            ),
        )
        .groupBy("country_name", "cutoff_year")
        .agg(
            F.count_if(is_train).alias("fit_count"),
            F.count_if(~is_train).alias("test_count"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
        )
        .filter(F.col("fit_count") >= 2)
    )


def _fit_line(total: Column, year: Column, window: WindowSpec | None = None) -> Column:
    """Return the fitted slope and centroid, which is more numerically stable than an intercept at year 0."""
    return F.struct(
        slope(total, year, window).alias("slope"),
        mean(year, window).alias("year"),
        mean(total, window).alias("total"),
    )


def _predict_total(year: Column) -> Column:
    return F.col("line.total") + F.col("line.slope") * (year - F.col("line.year"))
