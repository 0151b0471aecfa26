"""Audits of the air-quality sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.periods import seconds_between
from airledger.functions.values import all_not_null


def detect_outages(readings: DataFrame, min_minutes: float = 60) -> DataFrame:
    """Find gaps longer than ``min_minutes`` that follow a reading, for each sensor.

    A sensor that has not resumed is flagged ``still_silent``, and its gap ends at the latest reading of any sensor.

    Readings are grouped into time buckets of ``min_minutes``, so no outage fits within one bucket. Keeping only
    each bucket's first and last timestamp limits a sensor's window to one row per bucket, regardless of volume.
    """
    threshold_seconds = 60 * min_minutes
    bucket = F.floor(
        seconds_between(F.lit("1970").cast("timestamp_ntz"), F.col("event_time"))
        / threshold_seconds
    )
    valid_readings = readings.filter(all_not_null("sensor_id", "event_time"))
    buckets = valid_readings.groupBy("sensor_id", bucket.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    # Collect the timestamp as a string to avoid time zone conversion on the driver.
    max_event_time = F.lit(
        valid_readings.agg(F.max("event_time").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    next_event_time = F.lead("first").over(
        Window.partitionBy("sensor_id").orderBy("slot")
    )
    gaps = buckets.select(
        "sensor_id",
        F.col("last").alias("silent_from"),
        F.coalesce(next_event_time, max_event_time).alias("silent_until"),
        next_event_time.isNull().alias("still_silent"),
    )
    gap_seconds = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return gaps.filter(gap_seconds > threshold_seconds).withColumn(
        "minutes", gap_seconds / 60
    )
