"""Incremental loading of one kind of sector file from the landing zone.

The stream contains only file paths. File contents are read with the batch loader, so large
files are split across tasks and the same validation rules apply to every file.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from airledger.ingest.layout import DEFAULT_LAYOUT, SectorLayout
from airledger.ingest.sector_records import SectorFiles, warn_unmatched_files
from airledger.ingest.sector_validation import ValidationResult
from airledger.operators.frames import run_concurrently
from airledger.sources.landing import LandingFolder
from airledger.sources.warehouse import Warehouse

# Limits the number of paths that each batch collects to the driver.
MAX_FILES_PER_BATCH = 10_000


def get_rows_table_name(kind: str) -> str:
    """Return the table name for ingested ``kind`` records. Its columns match the raw table ``sector_<kind>``."""
    return f"landed_{kind}_rows"


def get_report_table_name(kind: str) -> str:
    """Return the table name for the per-file validation results of ``kind`` files."""
    return f"landed_{kind}_report"


def load_arrivals(
    arrivals: DataFrame,
    warehouse: Warehouse,
    landing_dir: str,
    kind: str,
    layout: SectorLayout = DEFAULT_LAYOUT,
) -> None:
    """Validate the ``kind`` files in a batch of paths, then append the valid files' records and each file's result."""
    layout = replace(layout, kinds=(kind,))
    paths = [
        path for (path,) in layout.wanted(arrivals).select("stored_path").collect()
    ]
    zone = LandingFolder(warehouse.spark, landing_dir, only=paths)

    def load() -> None:
        with SectorFiles.read(zone, layout).staged("sector") as files:
            validation = ValidationResult.of(files, profiled=[])
            tables = {
                get_rows_table_name(kind): validation.raw_rows(kind),
                get_report_table_name(kind): validation.report(),
            }
            run_concurrently(
                warehouse.spark,
                [partial(warehouse.append, name, df) for name, df in tables.items()],
            )

    warn_unmatched_files(layout.route(arrivals))
    zone.attempt(load)
