"""Facility emissions as a star schema: ``emissions_events`` with ``dim_locations`` and ``dim_sources``.

Surrogate keys are hashes of the natural keys, so they are stable across runs and can be added to
events without a join. Nulls are treated as regular key values, so no event is dropped for a null key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year
from airledger.functions.values import all_not_null, surrogate_key
from airledger.operators.frames import run_concurrently, union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.plans.normalize import get_latest_country_names
from airledger.quality.checks import DataCheckError, require_unique_key
from airledger.sources.scratch import checkpoint
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

EVENTS_TABLE = "emissions_events"
LOCATIONS_TABLE = "dim_locations"
SOURCES_TABLE = "dim_sources"

# Surrogate key column of each dimension.
DIMENSION_IDS = {LOCATIONS_TABLE: "location_id", SOURCES_TABLE: "source_class_id"}

_SOURCE_CLASS_KEY = ("sector", "subsector", "source_type")
_NATURAL_KEYS = {"location_id": ("iso3_country",), "source_class_id": _SOURCE_CLASS_KEY}


def publish_star_schema(raw: RawTables, warehouse: Warehouse) -> None:
    """Overwrite both dimensions, then the events table. Each table is published only if its checks pass."""
    emissions = raw["sector_sources"].filter(
        all_not_null("start_time", "emissions_quantity")
    )
    emissions = emissions.withColumns(
        {id_column: surrogate_key(*key) for id_column, key in _NATURAL_KEYS.items()}
    )

    # Derive both dimensions from a single scan of the events.
    distinct_keys = checkpoint(
        emissions.select(*_NATURAL_KEYS, "iso3_country", *_SOURCE_CLASS_KEY).distinct()
    )
    country_names = get_latest_country_names(
        raw["indicator_context"]
    ).withColumnRenamed("iso3", "iso3_country")
    dimensions = {
        LOCATIONS_TABLE: distinct_keys.select("location_id", "iso3_country")
        .distinct()
        .join(country_names, "iso3_country", "left"),
        SOURCES_TABLE: distinct_keys.select(
            "source_class_id", *_SOURCE_CLASS_KEY
        ).distinct(),
    }
    writes = [
        partial(
            warehouse.replace,
            name,
            dimension,
            check=require_unique_key(DIMENSION_IDS[name]),
        )
        for name, dimension in dimensions.items()
    ]
    run_concurrently(warehouse.spark, writes)

    events = emissions.select(
        *_NATURAL_KEYS,
        "source_id",
        "gas",
        "start_time",
        "emissions_quantity",
        emission_year(),
    )
    warehouse.replace(
        EVENTS_TABLE,
        events,
        "emission_year",
        check=partial(_check_referential_integrity, warehouse),
    )


def build_star_report(warehouse: Warehouse) -> DataFrame:
    """Aggregate event count, tonnes and time range by location, source class and gas, then join the dimensions."""
    report = (
        warehouse.read(EVENTS_TABLE)
        .groupBy(*DIMENSION_IDS.values(), "gas")
        .agg(
            F.count("*").alias("event_count"),
            F.sum("emissions_quantity").alias("emission_tonnes"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    for name, key in DIMENSION_IDS.items():
        report = skew_aware_join(report, warehouse.read(name), [key])
    return report.select(
        "iso3_country",
        "country_name",
        "region_name",
        *_SOURCE_CLASS_KEY,
        "gas",
        "event_count",
        "emission_tonnes",
        "first_start",
        "last_start",
    )


def _check_referential_integrity(warehouse: Warehouse, events: DataFrame) -> None:
    orphan_keys = [
        events.select(key).distinct().join(warehouse.read(name), key, "left_anti")
        for name, key in DIMENSION_IDS.items()
    ]
    if count := union_by_name(orphan_keys).count():
        raise DataCheckError(f"{count} ids in {EVENTS_TABLE} have no dimension row")
