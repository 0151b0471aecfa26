"""Jobs that build the models.

``data_dir`` holds the raw tables, either as ``<name>.parquet`` or as a warehouse populated by the loaders.
Tables are written to ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Setting ``facility_tonnes`` adds a total to the sector view that counts each facility's emissions once.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.units import WARMING_POTENTIALS
from airledger.ingest.layout import SectorLayout
from airledger.ingest.sector_files import load_release
from airledger.operators.frames import union_by_name
from airledger.plans import (
    build,
    facility_store,
    facts,
    harmonize,
    normalize,
    staging,
    star,
)
from airledger.sources.landing import LandingZone
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse


def _publish_staging_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staging.publish_view(
        name, staging.MODELS[name](RawTables.open(spark, data_dir))
    )


def _publish_facility_view(
    spark: SparkSession, data_dir: str, sector: str, facility_tonnes: bool
) -> DataFrame:
    raw = RawTables.open(spark, data_dir)
    model_df = staging.SECTOR_MODELS[sector](raw)
    if facility_tonnes:
        model_df = staging.with_facility_tonnes(model_df, raw, sector)
    return staging.publish_view(f"stg_{sector}", model_df)


def stg_national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of national CO2 totals with a non-null year, country and value."""
    return _publish_staging_view(spark, data_dir, "stg_national_totals")


def stg_indicator_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of yearly CO2, CO2 per capita, methane and nitrous oxide."""
    return _publish_staging_view(spark, data_dir, "stg_indicator_emissions")


def stg_indicator_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of yearly GDP, population, energy use and renewables."""
    return _publish_staging_view(spark, data_dir, "stg_indicator_context")


def stg_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of the buildings inventory."""
    return _publish_staging_view(spark, data_dir, "stg_buildings")


def stg_agriculture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of the agriculture inventory with its farm and owner counts."""
    return _publish_staging_view(spark, data_dir, "stg_agriculture")


def stg_power(
    spark: SparkSession, data_dir: str, facility_tonnes: bool = False
) -> DataFrame:
    """Publish the view of the power inventory with its plant and owner counts."""
    return _publish_facility_view(spark, data_dir, "power", facility_tonnes)


def stg_transportation(
    spark: SparkSession, data_dir: str, facility_tonnes: bool = False
) -> DataFrame:
    """Publish the view of the transportation inventory with its facility and operator counts."""
    return _publish_facility_view(spark, data_dir, "transportation", facility_tonnes)


def stg_waste(
    spark: SparkSession, data_dir: str, facility_tonnes: bool = False
) -> DataFrame:
    """Publish the view of the waste inventory with its facility counts and capacity."""
    return _publish_facility_view(spark, data_dir, "waste", facility_tonnes)


def fct_emissions_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fan-out fact table, which repeats each total for every combination of matching sector rows."""
    models = staging.build_all_models(RawTables.open(spark, data_dir))
    return facts.publish_emissions_by_country(models, Warehouse(spark, warehouse_dir))


def fct_country_year(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    gas: str = "co2",
    exclude: Collection[str] = (),
) -> DataFrame:
    """Write the fact table with one row per country and year, the grain that downstream analyses expect."""
    return facts.publish_country_year(
        RawTables.open(spark, data_dir), Warehouse(spark, warehouse_dir), gas, exclude
    )


def fct_country_year_resolved(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    gas: str = "co2",
) -> DataFrame:
    """Write the country-year fact table after resolving unmatched country names through the alias table."""
    raw = RawTables.open(spark, data_dir)
    resolved_tables = raw.replacing(
        national_totals=normalize.standardize_country_names(raw)
    )
    return facts.publish_country_year(
        resolved_tables,
        Warehouse(spark, warehouse_dir),
        gas,
        table="fct_country_year_resolved",
    )


def build_and_test_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build every staging view and both fact tables, and test each for null and duplicate keys."""
    return build.build_and_test_models(
        RawTables.open(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def landing_to_fact(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    gas: str = "co2",
    **layout,
) -> DataFrame:
    """Run the pipeline from landing zone to validated fact table, resuming an interrupted run where it left off."""
    zone = LandingZone.open(spark, landing_dir)
    return build.landing_to_fact(
        zone, Warehouse(spark, warehouse_dir), gas, SectorLayout(**layout)
    )


def model_chain(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    gas: str = "ch4",
) -> DataFrame:
    """Union the five sector models into one inventory table, and publish a view for ``gas`` (methane by default)."""
    return build.publish_inventory(
        RawTables.open(spark, data_dir), Warehouse(spark, warehouse_dir), gas
    )


def star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write facility emissions as a star schema with location and source dimensions, and build a report from it."""
    warehouse = Warehouse(spark, warehouse_dir)
    star.publish_star_schema(RawTables.open(spark, data_dir), warehouse)
    return star.build_star_report(warehouse)


def to_co2e(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = WARMING_POTENTIALS,
) -> DataFrame:
    """Convert inventories in mixed units and gases to tonnes of CO2-equivalent."""
    return normalize.to_co2e(RawTables.open(spark, data_dir)["sector_country"], weights)


def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country names in the national totals to ISO3 codes, flagging unmatched and ambiguous names."""
    raw = RawTables.open(spark, data_dir)
    return normalize.resolve_countries(raw["national_totals"], raw["country_aliases"])


def harmonize_emissions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the three country-level sources to one deduplicated CO2-equivalent table, and return yearly totals."""
    harmonized_df = harmonize.harmonize(
        RawTables.open(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return harmonize.yearly_figures(harmonized_df)


def deduplicate_facility_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest report per facility, gas and period, with each key's row count before deduplication."""
    sources_df = RawTables.open(spark, data_dir)["sector_sources"]
    warehouse = Warehouse(spark, warehouse_dir)
    latest_df = facility_store.write_current_reports(
        sources_df, warehouse, "facility_rows_deduplicated", "row_count"
    )
    return latest_df.select(
        *facility_store.REPORT_KEY,
        "iso3_country",
        "emissions_quantity",
        "modified_date",
        "row_count",
    )


def append_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append the raw facility rows and then the landing zone rows to the facility table, and return load metrics.

    Only new keys are inserted, so reruns are idempotent. Landing files are read from
    ``landing_dir``, which defaults to ``data_dir``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    zone = LandingZone.open(spark, landing_dir or data_dir)
    deliveries = RawTables.open(spark, data_dir)["sector_sources"], load_release(
        zone, warehouse
    )
    return union_by_name(
        facility_store.ingest_delivery(
            delivery_df, warehouse, f"delivery_{number}"
        ).select(F.lit(number).alias("delivery"), "*")
        for number, delivery_df in enumerate(deliveries, 1)
    )


def upsert_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert a release into the facility table: insert new reports, update existing ones and skip stale ones.

    If the table does not exist, it is first initialized from the raw facility rows. The release is read
    from ``landing_dir``, which defaults to ``data_dir``.
    """
    raw = RawTables.open(spark, data_dir)
    zone = LandingZone.open(spark, landing_dir or data_dir)
    merged_df = facility_store.merge_landed_release(
        zone, Warehouse(spark, warehouse_dir), raw
    )
    return merged_df.select(
        *facility_store.REPORT_KEY, "emissions_quantity", "modified_date", "action"
    )


def partitioned_store(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Overwrite one year's partition (the latest by default) in the cleaned facility table, and summarize the table.

    If the table does not exist, all years are backfilled first.
    """
    sources_df = RawTables.open(spark, data_dir)["sector_sources"]
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(facility_store.CLEANED_TABLE):
        facility_store.write_year_partitions(sources_df, warehouse)
    year = facility_store.get_latest_year(sources_df) if year is None else year
    if year is not None:
        facility_store.write_year_partitions(sources_df, warehouse, year)
    return facility_store.summarize_by_year(
        warehouse.read(facility_store.CLEANED_TABLE)
    )
