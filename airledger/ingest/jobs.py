"""Ingestion jobs that read from the landing zone.

``landing_dir`` is a directory or archive of delivered files. Tables are written under
``warehouse_dir``, which defaults to a new directory inside the cluster's ``spark.checkpoint.dir``. The
sector jobs pass extra keyword arguments to :class:`~airledger.ingest.layout.SectorLayout`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.ingest import (
    indicators,
    landing_zone,
    national_totals,
    sector_files,
    weather,
)
from airledger.ingest.layout import SectorLayout, build_manifest
from airledger.ingest.refresh import refresh
from airledger.ingest.sector_records import SectorFiles
from airledger.ingest.sector_validation import ValidationResult
from airledger.sources.landing import LandingZone
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse


def load_landing_zone(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, **layout
) -> DataFrame:
    """Load the national totals and all sector files into raw tables, and return a summary of each table."""
    zone = LandingZone.open(spark, landing_dir)
    return landing_zone.load_landing_zone(
        zone, Warehouse(spark, warehouse_dir), SectorLayout(**layout)
    )


def load_national_totals(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the wide-format exports (one column per country) into the long-format national CO2 totals table."""
    return national_totals.load_national_totals(
        LandingZone.open(spark, landing_dir), Warehouse(spark, warehouse_dir)
    )


def load_sector_files(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, **layout
) -> DataFrame:
    """Load the sector files into one typed table per sector and kind, and report each file's load status."""
    zone = LandingZone.open(spark, landing_dir)
    return sector_files.load_sector_files(
        zone, Warehouse(spark, warehouse_dir), SectorLayout(**layout)
    )


def load_facility_rows(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, **layout
) -> DataFrame:
    """Load only the facility emission files, and return their rows with each row's source file."""
    zone = LandingZone.open(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return sector_files.load_facility_rows(
        zone, warehouse, SectorLayout(**layout)
    ).select(
        "sector",
        "source_id",
        "source_name",
        "source_type",
        "iso3_country",
        "subsector",
        "start_time",
        "end_time",
        "lat",
        "lon",
        "gas",
        "emissions_quantity",
        "activity",
        "modified_date",
        "_source_file",
    )


def load_indicator_emissions(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = indicators.YEARS,
) -> DataFrame:
    """Load CO2, CO2 per capita, methane and nitrous oxide by country and year from the JSON pages."""
    zone = LandingZone.open(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return indicators.load_indicators(zone, warehouse, ["indicator_emissions"], years)[
        "indicator_emissions"
    ]


def load_indicator_context(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = indicators.YEARS,
) -> DataFrame:
    """Load GDP, population, energy use and renewables by country and year from the JSON pages."""
    zone = LandingZone.open(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return indicators.load_indicators(zone, warehouse, ["indicator_context"], years)[
        "indicator_context"
    ]


def landing_manifest(spark: SparkSession, landing_dir: str, **layout) -> DataFrame:
    """List the landing zone files with their sizes and target raw tables."""
    return build_manifest(
        LandingZone.open(spark, landing_dir).files(), SectorLayout(**layout)
    )


def infer_column_types(spark: SparkSession, landing_dir: str, **layout) -> DataFrame:
    """Infer each raw sector table's column types from all cells of the files that pass validation."""
    files = SectorFiles.read(
        LandingZone.open(spark, landing_dir), SectorLayout(**layout)
    )
    return ValidationResult.of(files, files.names).column_types()


def country_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the lookup from country name to codes, region and income level."""
    return indicators.country_lookup(LandingZone.open(spark, landing_dir).pages())


def unreadable_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the JSON pages that are empty, truncated or error responses, so that they can be refetched."""
    return indicators.unreadable_pages(LandingZone.open(spark, landing_dir).pages())


def load_weather_grid(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the decoded weather files into the grid table, with one row per country bounding box, date and cell."""
    files = weather.WeatherFiles(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return files.attempt(lambda: weather.load_weather_grid(files.rows(), warehouse))


def refresh_raw_store(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, **layout
) -> DataFrame:
    """Load a partial release, preserve the tables it omits, and report the status of each file, folder and table."""
    zone = LandingZone.open(spark, landing_dir)
    grids = weather.WeatherFiles(spark, landing_dir)
    return refresh(
        zone,
        grids if grids.exist() else None,
        Warehouse(spark, warehouse_dir),
        SectorLayout(**layout),
    )


def grid_subset(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    """Filter the weather grids by variable, year, month and bounding box."""
    return weather.subset_grids(
        RawTables.open(spark, data_dir)["weather_grids"], weather.GridRequest(**request)
    )
