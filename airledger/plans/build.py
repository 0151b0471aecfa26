"""Pipelines that build multiple tables in dependency order."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.ingest.indicators import load_indicators
from airledger.ingest.layout import DEFAULT_LAYOUT, LABEL_COLUMNS, SectorLayout
from airledger.ingest.national_totals import load_national_totals
from airledger.ingest.sector_files import load_sector_files
from airledger.operators.frames import run_concurrently, union_by_name
from airledger.plans import facts, staging
from airledger.quality import checks
from airledger.sources.landing import LandingZone
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INVENTORY_TABLE = "sector_inventory"
QUALITY_REPORT_TABLE = "quality_report"

_PERIOD_KEY = ["subsector", "gas", "emission_year"]

# Key columns used to check each model for null and duplicate keys.
GRAINS = {
    "stg_national_totals": facts.FACT_KEY,
    "stg_indicator_emissions": ["iso3", "observation_year"],
    "stg_indicator_context": ["iso3", "observation_year"],
    "stg_agriculture": ["iso3", *_PERIOD_KEY],
    "stg_buildings": ["iso3", *_PERIOD_KEY],
    "stg_power": ["iso3_country", *_PERIOD_KEY],
    "stg_transportation": ["iso3_country", *_PERIOD_KEY],
    "stg_waste": ["iso3_country", *_PERIOD_KEY],
    facts.BY_COUNTRY_TABLE: facts.FACT_KEY,
    facts.COUNTRY_YEAR_TABLE: facts.FACT_KEY,
}


def build_and_test_models(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Publish the staging views and both fact tables, then query each by name to test its grain.

    Test failures are reported in the result and do not fail the run.
    """
    spark = warehouse.spark
    views = {
        name: staging.publish_view(name, df)
        for name, df in staging.build_all_models(raw).items()
    }
    builders = {
        facts.BY_COUNTRY_TABLE: partial(
            facts.publish_emissions_by_country, views, warehouse
        ),
        facts.COUNTRY_YEAR_TABLE: partial(facts.publish_country_year, raw, warehouse),
    }
    for name, fact_df in zip(builders, run_concurrently(spark, builders.values())):
        staging.publish_view(name, fact_df)

    def check_grain(name: str) -> DataFrame:
        materialization = F.lit("table" if name in builders else "view").alias(
            "materialization"
        )
        return checks.summarize_key_quality(spark.table(name), GRAINS[name]).select(
            materialization, "*"
        )

    return checks.union_table_results(
        {name: check_grain(name) for name in GRAINS}, "model_name"
    )


def publish_inventory(
    raw: RawTables, warehouse: Warehouse, gas: str = "ch4"
) -> DataFrame:
    """Union the five sector models into one table covering all gases, and publish a view filtered to ``gas``."""
    sectors_df = union_by_name(
        build_model(raw).withColumnsRenamed(staging.SHORT_COLUMN_NAMES)
        for build_model in staging.SECTOR_MODELS.values()
    )
    columns = [
        "iso3",
        "sector",
        "subsector",
        "emission_year",
        "gas",
        "emission_tonnes",
        "facility_count",
    ]
    inventory_df = warehouse.replace(INVENTORY_TABLE, sectors_df.select(*columns))
    return staging.publish_view(
        f"{INVENTORY_TABLE}_{gas}", inventory_df.filter(F.col("gas") == gas)
    )


def landing_to_fact(
    zone: LandingZone,
    warehouse: Warehouse,
    gas: str = "co2",
    layout: SectorLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load the landing zone, write a data quality report for the raw tables, and publish the fact table.

    A run is identified by the landing zone fingerprint and its settings. Rerunning with the same inputs
    resumes an interrupted run from the first unpublished table; any change starts a new run.
    """
    spark = warehouse.spark
    run_warehouse = warehouse.for_run(f"{zone.fingerprint()} {gas} {layout}")
    run_concurrently(
        spark,
        [
            partial(
                load_sector_files,
                zone,
                run_warehouse,
                replace(layout, text_columns=LABEL_COLUMNS),
            ),
            partial(load_national_totals, zone, run_warehouse),
            partial(load_indicators, zone, run_warehouse),
        ],
    )
    raw = RawTables.loaded(run_warehouse)
    for failed_check in (
        run_warehouse.replace(QUALITY_REPORT_TABLE, checks.quality_report(raw))
        .filter(~F.col("passed"))
        .collect()
    ):
        log.warning(
            "%(table_name)s.%(column_name)s: %(negative_count)d negative and %(null_count)d null in %(row_count)d rows",
            failed_check.asDict(),
        )
    return facts.publish_country_year(raw, run_warehouse, gas)
