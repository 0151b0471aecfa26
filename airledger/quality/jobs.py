"""Data quality and audit jobs. Each returns the issues it finds instead of failing on them."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.ingest.layout import LABEL_COLUMNS, SectorLayout
from airledger.ingest.sector_records import SectorFiles
from airledger.operators.frames import run_concurrently
from airledger.plans.views import load_table
from airledger.quality import audits, checks, landed, sensors
from airledger.sources.landing import LandingZone
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse


def check_unique(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = checks.RAW_KEYS,
) -> DataFrame:
    """List duplicate keys in the raw tables. A table passes if it has no rows in the result.

    To check other tables or models, pass ``keys`` as a mapping from name to key columns.
    """
    tasks = [
        partial(checks.repeated_keys, load_table(spark, data_dir, name), key)
        for name, key in keys.items()
    ]
    duplicates = checks.union_table_results(
        dict(zip(keys, run_concurrently(spark, tasks)))
    )
    return duplicates.select(
        *(name for name in duplicates.columns if name != "occurrences"), "occurrences"
    )


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "sector_sources",
    required: Sequence[str] = checks.REQUIRED_FACILITY_COLUMNS,
) -> DataFrame:
    """List facility rows with nulls in required columns, along with their source files.

    Pass ``table`` and ``required`` to check the columns of another table or model.
    """
    df = load_table(spark, data_dir, table)
    lineage_columns = [
        name
        for name in ("sector", "_source_file")
        if name in df.columns and name not in required
    ]
    return checks.find_rows_with_nulls(df.select(*required, *lineage_columns), required)


def quality_report(
    spark: SparkSession, data_dir: str, max_null_pct: float = 5
) -> DataFrame:
    """Check the raw measures for negative values and high null rates."""
    return checks.quality_report(RawTables.open(spark, data_dir), max_null_pct)


def enforce_schema(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, **layout
) -> DataFrame:
    """Split landed sector records into valid and quarantined rows, and count both by file."""
    layout.setdefault("text_columns", LABEL_COLUMNS)
    files = SectorFiles.read(
        LandingZone.open(spark, landing_dir), SectorLayout(**layout)
    )
    return landed.enforce_schema(files, Warehouse(spark, warehouse_dir))


def schema_drift(spark: SparkSession, landing_dir: str, **layout) -> DataFrame:
    """List added, missing and retyped columns in the landed sector files."""
    return landed.schema_drift(
        SectorFiles.read(LandingZone.open(spark, landing_dir), SectorLayout(**layout))
    )


def lineage_audit(spark: SparkSession, data_dir: str, gas: str = "co2") -> DataFrame:
    """Trace each country's annual sector total back to its source files."""
    return audits.trace_lineage(RawTables.open(spark, data_dir)["sector_country"], gas)


def missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the countries and years whose national total is missing or zero."""
    return audits.missing_totals(RawTables.open(spark, data_dir)["national_totals"])


def facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country inventory total with the summed emissions of its known facilities."""
    return audits.facility_coverage(RawTables.open(spark, data_dir))


def unknown_country_codes(
    spark: SparkSession, data_dir: str, gas: str = "co2"
) -> DataFrame:
    """List unmatched inventory country codes and the tonnes excluded from the fact tables as a result."""
    return audits.unknown_country_codes(RawTables.open(spark, data_dir), gas)


def fact_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and how often join fan-out duplicates totals in the wide fact table, without building it."""
    return audits.fact_fan_out(RawTables.open(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much revisions have changed facility emissions since they were first published."""
    return audits.revision_impact(RawTables.open(spark, data_dir)["sector_sources"])


def weather_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather file's time range, missing months, duplicate time steps and null cells."""
    return audits.audit_weather_files(RawTables.open(spark, data_dir)["weather_grids"])


def sensor_outages(
    spark: SparkSession, data_dir: str, min_minutes: float = 60
) -> DataFrame:
    """List gaps in each sensor's readings, during which its hourly metrics are unreliable."""
    return sensors.detect_outages(
        RawTables.open(spark, data_dir)["sensor_readings"], min_minutes
    )
