"""Load sector CSV files into one typed raw table per sector and kind. Each file is loaded or rejected in full."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.ingest.layout import DEFAULT_LAYOUT, LABEL_COLUMNS, SectorLayout
from airledger.ingest.sector_records import SectorFiles, source_file
from airledger.ingest.sector_validation import LOADED, ValidationResult
from airledger.operators.frames import create_empty_df, union_by_name
from airledger.sources.landing import LandingZone
from airledger.sources.schemas import SECTORS, get_sector_table_name
from airledger.sources.tables import SECTOR_LOAD_REPORT_TABLE, RawTables
from airledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RELEASE = "facility_release"
RELEASE_REPORT = "facility_release_report"

_LATEST_LOAD_COLUMN = "from_latest_load"


def load_sector_files(
    zone: LandingZone,
    warehouse: Warehouse,
    layout: SectorLayout = DEFAULT_LAYOUT,
    keep_unsupplied: bool = False,
) -> DataFrame:
    """Overwrite the raw sector tables of the configured kinds from valid files, and return a per-file load report.

    A table with no valid source file is truncated, unless ``keep_unsupplied`` marks the release as partial.
    The stored report retains its rows for unchanged tables.
    """
    target_tables = [
        get_sector_table_name(sector, kind)
        for sector in SECTORS
        for kind in layout.kinds
    ]

    def load() -> None:
        with SectorFiles.read(zone, layout).staged() as files:
            validation = ValidationResult.of(files)
            tables = validation.typed_tables()
            replaced = list(tables) if keep_unsupplied else target_tables
            for name in replaced:
                if name not in tables and warehouse.has(name):
                    log.warning(
                        "No good file with a known name supplies %s any more, so it is now empty",
                        name,
                    )
                    tables[name] = create_empty_df(
                        zone.spark, {"_source_file": "string"}
                    )
            written = warehouse.replace_all(tables)
        report = _with_rows_loaded(validation.report(), written).withColumn(
            _LATEST_LOAD_COLUMN, F.lit(True)
        )
        if warehouse.has(SECTOR_LOAD_REPORT_TABLE):
            table = F.col("target_table")
            is_loaded = F.col("status") == LOADED
            retained_rows = warehouse.read(SECTOR_LOAD_REPORT_TABLE).filter(
                ~table.isin(target_tables) | is_loaded & ~table.isin(replaced)
            )
            report = union_by_name(
                [report, retained_rows.withColumn(_LATEST_LOAD_COLUMN, F.lit(False))]
            )
        warehouse.replace(SECTOR_LOAD_REPORT_TABLE, report)

    if not warehouse.is_done(SECTOR_LOAD_REPORT_TABLE):
        zone.attempt(load)
    return (
        warehouse.read(SECTOR_LOAD_REPORT_TABLE)
        .filter(_LATEST_LOAD_COLUMN)
        .drop(_LATEST_LOAD_COLUMN)
    )


def load_facility_rows(
    zone: LandingZone, warehouse: Warehouse, layout: SectorLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Load only the facility emission files, and return the written rows of all sectors as one DataFrame."""
    load_sector_files(
        zone, warehouse, replace(layout, kinds=("sources",), text_columns=LABEL_COLUMNS)
    )
    return RawTables.loaded(warehouse)["sector_sources"]


def load_release(
    zone: LandingZone, warehouse: Warehouse, layout: SectorLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Load the valid facility files of all sectors into one table without modifying the raw tables."""

    def load() -> DataFrame:
        with SectorFiles.read(zone, replace(layout, kinds=("sources",))).staged(
            "sector"
        ) as files:
            validation = ValidationResult.of(files, profiled=[])
            tables = {
                RELEASE: validation.raw_rows("sources"),
                RELEASE_REPORT: validation.report(),
            }
            return warehouse.replace_all(tables)[RELEASE]

    return zone.attempt(load)


def _with_rows_loaded(
    report: DataFrame, written_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``rows_loaded`` per file, counted from the written tables as an independent reconciliation check."""
    key_schema = {"target_table": "string", "_source_file": "string"}
    key_dfs = [
        df.select(F.lit(name).alias("target_table"), "_source_file")
        for name, df in written_tables.items()
    ]
    row_counts = (
        union_by_name([create_empty_df(report.sparkSession, key_schema), *key_dfs])
        .groupBy(*key_schema)
        .count()
    )
    return (
        report.select("*", source_file())
        .join(row_counts, list(key_schema), "left")
        .select(*report.columns, F.zeroifnull("count").alias("rows_loaded"))
    )
