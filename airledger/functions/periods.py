"""Date and time expressions for ``timestamp_ntz`` columns, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def emission_year() -> Column:
    """Return the year a reporting period is attributed to, based on its start time."""
    return F.year("start_time").alias("emission_year")


def in_years(timestamp_column: str, first_year: int, last_year: int) -> Column:
    """Check whether a timestamp is in an inclusive year range. Unlike filtering on ``year()``, this allows data skipping."""
    start, end = (
        F.lit(f"{year:04d}").cast("timestamp_ntz")
        for year in (first_year, last_year + 1)
    )
    return (F.col(timestamp_column) >= start) & (F.col(timestamp_column) < end)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times that fall in a daylight saving gap."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def is_monthly_period() -> Column:
    """Check whether a reporting period starts and ends in the same calendar month."""
    return month_start("start_time") == month_start("end_time")
