"""Load all CSV files from a landing zone in a single run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.ingest import national_totals
from airledger.ingest.layout import DEFAULT_LAYOUT, SectorLayout
from airledger.ingest.sector_files import load_sector_files
from airledger.ingest.sector_validation import LOADED
from airledger.operators.frames import run_concurrently, union_by_name
from airledger.sources.landing import TOTALS_FOLDER, LandingZone
from airledger.sources.warehouse import Warehouse


def load_landing_zone(
    zone: LandingZone, warehouse: Warehouse, layout: SectorLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Load the national totals and the sector files, and return a summary of each written table.

    ``emissions_sum`` sums across all gases and units, so it is only meaningful as a control total for comparing loads.
    """
    load_totals = partial(national_totals.load_national_totals, zone, warehouse)
    _, report = run_concurrently(
        zone.spark, [load_totals, partial(load_sector_files, zone, warehouse, layout)]
    )
    totals_file_count = (
        zone.files(TOTALS_FOLDER).filter(~F.col("path").isin(zone.unreadable)).count()
    )
    sector_file_counts = (
        report.filter(F.col("status") == LOADED)
        .groupBy("target_table")
        .count()
        .collect()
    )
    totals_summary = _describe_table(
        warehouse, national_totals.TABLE, totals_file_count, "emissions_mtco2"
    )
    return union_by_name(
        [
            totals_summary,
            *(
                _describe_table(warehouse, name, count, "emissions_quantity")
                for name, count in sector_file_counts
            ),
        ]
    )


def _describe_table(
    warehouse: Warehouse, table_name: str, file_count: int, measure_col: str
) -> DataFrame:
    df = warehouse.read(table_name)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(file_count).cast("bigint").alias("files_loaded"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        (F.sum(measure_col) if measure_col in df.columns else F.lit(None))
        .cast("double")
        .alias("emissions_sum"),
    )
