"""Idempotent ingestion and hourly aggregation of sensor readings.

A redelivered reading is an exact duplicate, so it has the same date as the original. The tables are
partitioned by day, and each batch reads only the partitions it affects.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import hour_start
from airledger.functions.values import all_not_null
from airledger.operators.frames import run_concurrently
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import append_new_keys, read_affected_partitions, upsert
from airledger.sources.scratch import checkpoint
from airledger.sources.warehouse import Warehouse

LANDED_TABLE = "landed_readings"
UNTIMED_TABLE = "untimed_readings"
HOURLY_TABLE = "hourly_air_quality"

DAY_COLUMN = "day"

_HOURLY_KEY = ["iso3_country", "pollutant", "hour_start"]


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a country, pollutant, event time and concentration >= 0 (excludes error codes like -999)."""
    return readings.filter(
        all_not_null("iso3_country", "pollutant", "event_time")
        & (F.col("concentration") >= 0)
    )


def land(batch: DataFrame, warehouse: Warehouse) -> None:
    """Append new readings by ``reading_id``, routing those with a null event time to a separate table."""
    has_event_time = all_not_null("event_time")
    dfs_by_table = {
        LANDED_TABLE: batch.filter(has_event_time).withColumn(
            DAY_COLUMN, F.to_date("event_time")
        ),
        UNTIMED_TABLE: batch.filter(~has_event_time).withColumn(
            DAY_COLUMN, F.to_date("sent_time")
        ),
    }
    append_tasks = [
        partial(append_new_keys, warehouse, table, df, ["reading_id"], DAY_COLUMN)
        for table, df in dfs_by_table.items()
    ]
    run_concurrently(warehouse.spark, append_tasks)


def update_hourly_figures(batch: DataFrame, warehouse: Warehouse) -> None:
    """Ingest the batch, then recompute and upsert aggregates for the affected hours, however late the data is."""
    land(batch, warehouse)
    affected_df = _with_hour(batch).withColumn(DAY_COLUMN, F.to_date("event_time"))
    landed_df = _with_hour(
        read_affected_partitions(warehouse, LANDED_TABLE, affected_df, DAY_COLUMN)
    )
    hourly_df = (
        skew_aware_join(
            landed_df,
            affected_df.select(*_HOURLY_KEY).distinct(),
            _HOURLY_KEY,
            "left_semi",
        )
        .groupBy(*_HOURLY_KEY, DAY_COLUMN)
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.avg("concentration").alias("mean_concentration"),
            F.max("concentration").alias("max_concentration"),
        )
    )
    upsert(warehouse, HOURLY_TABLE, checkpoint(hourly_df), _HOURLY_KEY, DAY_COLUMN)


def _with_hour(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings).withColumn(
        "hour_start", hour_start("event_time")
    )
