"""Streaming job entry points, each returning the table it maintains.

Each job processes the data that has arrived since its last run on the same ``warehouse_dir`` and then stops.
Set ``every`` to a trigger interval, such as ``"5 minutes"``, to keep it running.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.ingest.layout import EXPECTED_COLUMNS, SectorLayout
from airledger.plans.facility_store import REPORT_KEY, PRECEDENCE_COLUMNS
from airledger.sources.landing import SECTORS_FOLDER, LandingFolder
from airledger.sources.tables import stream_table
from airledger.sources.warehouse import Warehouse
from airledger.streaming import emission_totals, landing_files, readings
from airledger.streaming.batches import run_stream


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest every sensor reading exactly once, despite redeliveries and restarts."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream = stream_table(spark, data_dir, "sensor_readings")
    return run_stream(
        readings.LANDED_TABLE, stream, warehouse, readings.land, every
    ).drop(readings.DAY_COLUMN)


def stream_hourly_air_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly air-quality aggregates per country and pollutant.

    This also ingests the readings, so run it instead of ``stream_ingest`` on a given warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stream = stream_table(spark, data_dir, "sensor_readings")
    return run_stream(
        readings.HOURLY_TABLE, stream, warehouse, readings.update_hourly_figures, every
    ).drop(readings.DAY_COLUMN)


def stream_emission_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain yearly emission totals per country and gas as facility reports and revisions arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream = stream_table(spark, data_dir, "sector_sources").select(
        *REPORT_KEY, *PRECEDENCE_COLUMNS
    )
    totals = run_stream(
        emission_totals.TOTALS_TABLE,
        stream,
        warehouse,
        emission_totals.update_totals,
        every,
    )
    return emission_totals.format_totals(totals)


def stream_landing_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    kind: str = "country",
    **layout,
) -> DataFrame:
    """Load each country inventory file exactly once as it arrives in a landing directory.

    Set ``kind`` to load another kind of sector file. Returns the expected columns for that kind.
    """
    arrivals = LandingFolder(spark, landing_dir).arrivals(
        SECTORS_FOLDER, landing_files.MAX_FILES_PER_BATCH
    )
    handler = partial(
        landing_files.load_arrivals,
        landing_dir=landing_dir,
        kind=kind,
        layout=SectorLayout(**layout),
    )
    df = run_stream(
        landing_files.get_rows_table_name(kind),
        arrivals,
        Warehouse(spark, warehouse_dir),
        handler,
        every,
    )
    expected_columns = [
        name
        for name in EXPECTED_COLUMNS[kind]
        if name in df.columns and name != "sector"
    ]
    return df.select("sector", *expected_columns, "_source_file")
