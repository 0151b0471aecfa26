"""Refresh an existing raw store from a partial release that covers only some of its tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.ingest import national_totals, weather
from airledger.ingest.layout import DEFAULT_LAYOUT, SectorLayout, build_manifest
from airledger.ingest.sector_files import load_sector_files
from airledger.ingest.sector_validation import LOADED
from airledger.ingest.weather import WeatherFiles
from airledger.operators.frames import create_string_df, run_concurrently, union_by_name
from airledger.sources.landing import SECTORS_FOLDER, TOTALS_FOLDER, LandingZone
from airledger.sources.recovery import UNREADABLE
from airledger.sources.schemas import SECTORS
from airledger.sources.warehouse import Warehouse

REPORT_TABLE = "refresh_report"


def refresh(
    zone: LandingZone,
    grids: WeatherFiles | None,
    warehouse: Warehouse,
    layout: SectorLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Overwrite tables that have a valid CSV file in the release, add its weather data, and preserve the rest.

    The stored report has one row per ``file`` in the release with its status, per ``absent`` sector ``folder``,
    and per raw ``table`` (``written`` or ``kept``) with its current row count. Tables are published one at a
    time, so an interrupted run leaves no partially written table and is safe to rerun.
    """

    def load_totals() -> bool:
        has_input = (
            not zone.files(TOTALS_FOLDER)
            .filter(~F.col("path").isin(zone.unreadable))
            .isEmpty()
        )
        if has_input:
            warehouse.replace(
                national_totals.TABLE,
                national_totals.unpivot_totals(zone.records(TOTALS_FOLDER)),
            )
        return has_input

    def load_weather() -> bool:
        has_input = not grids.rows().isEmpty()
        if has_input:
            weather.load_weather_grid(grids.rows(), warehouse)
        return has_input

    loaders = {national_totals.TABLE: partial(zone.attempt, load_totals)}
    if grids:
        loaders[weather.TABLE] = partial(grids.attempt, load_weather)
    load_sectors = partial(
        load_sector_files, zone, warehouse, layout, keep_unsupplied=True
    )
    sector_report, *written_flags = run_concurrently(
        zone.spark, [load_sectors, *loaders.values()]
    )

    written = {name for name, was_written in zip(loaders, written_flags) if was_written}
    sector_tables = (
        sector_report.filter(F.col("status") == LOADED)
        .select("target_table")
        .distinct()
    )
    written |= {name for (name,) in sector_tables.collect()}
    sections = {
        "file": [_get_file_statuses(zone, grids, sector_report, layout)],
        "folder": [_find_missing_folders(zone)],
        "table": [
            _get_table_status(warehouse, name, name in written)
            for name in warehouse.tables()
            if _is_raw_table(name)
        ],
    }
    report_dfs = [
        df.select(F.lit(item_type).alias("item_type"), "*")
        for item_type, dfs in sections.items()
        for df in dfs
    ]
    return warehouse.replace(REPORT_TABLE, union_by_name(report_dfs).hint("rebalance"))


def _get_file_statuses(
    zone: LandingZone,
    grids: WeatherFiles | None,
    sector_report: DataFrame,
    layout: SectorLayout,
) -> DataFrame:
    """Return one status per file. If a file has several, the first in ``status_dfs`` takes precedence."""
    manifest = build_manifest(zone.files(), layout).filter(
        F.substring_index("path", "/", 1) != f"{weather.GRIDS}.parquet"
    )
    loaded_dfs = [manifest.filter(F.col("path").startswith(TOTALS_FOLDER))]
    unreadable = list(zone.unreadable)
    if grids:
        loaded_dfs.append(grids.rows().select(F.col("file_name").alias("path")))
        unreadable += grids.unreadable
    status_dfs = [
        sector_report,
        create_string_df(zone.spark, "path", unreadable).withColumn(
            "status", F.lit(UNREADABLE)
        ),
        union_by_name(loaded_dfs).withColumn("status", F.lit(LOADED)),
        manifest,
    ]
    ranked = union_by_name(
        df.select("path", "status", F.lit(rank).alias("rank"))
        for rank, df in enumerate(status_dfs)
    )
    return ranked.groupBy(F.col("path").alias("item")).agg(
        F.min_by("status", "rank").alias("status"),
        F.lit(None).cast("bigint").alias("row_count"),
    )


def _find_missing_folders(zone: LandingZone) -> DataFrame:
    expected = create_string_df(
        zone.spark, "item", [f"{SECTORS_FOLDER}{sector}" for sector in SECTORS]
    )
    present = zone.files(SECTORS_FOLDER).select(
        F.regexp_extract("path", "^([^/]*/[^/]*)/", 1).alias("item")
    )
    return expected.join(present.distinct(), "item", "left_anti").withColumn(
        "status", F.lit("absent")
    )


def _is_raw_table(table: str) -> bool:
    return table in (national_totals.TABLE, weather.TABLE) or table.startswith("ct_")


def _get_table_status(warehouse: Warehouse, table: str, was_written: bool) -> DataFrame:
    status = F.lit("written" if was_written else "kept").alias("status")
    return warehouse.read(table).select(
        F.lit(table).alias("item"), status, F.count("*").alias("row_count")
    )
