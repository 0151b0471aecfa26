"""Full and incremental loads of the facility reports table.

A report holds a facility's emissions for one gas and period. The table is partitioned by the period's
start year. The year is derived from the report key, so a delivery only affects the partitions for its own years.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year, in_years
from airledger.functions.values import all_not_null
from airledger.ingest.sector_files import RELEASE, load_release
from airledger.operators.dealing import repartition_and_reduce
from airledger.operators.frames import (
    conform_to_schema,
    run_concurrently,
    union_by_name,
)
from airledger.operators.joins import size_aware_join
from airledger.operators.keyed import (
    append_new_keys,
    deduplicate_by_key,
    deduplicate_by_key_clustered,
    read_affected_partitions,
    upsert,
)
from airledger.sources.landing import LandingZone
from airledger.sources.schemas import SCHEMAS
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

REPORTS_TABLE = "facility_reports"
RELEASE_CHANGES_TABLE = "facility_release_changes"
CLEANED_TABLE = "facility_rows_by_year"

YEAR_COLUMN = "emission_year"
REPORT_KEY = ["source_id", "gas", "start_time"]

# Deduplication keeps the report that sorts highest on these columns for each key.
PRECEDENCE_COLUMNS = ["modified_date", "emissions_quantity", "iso3_country"]


def with_year(sources_df: DataFrame) -> DataFrame:
    """Add the ``emission_year`` partition column to facility rows."""
    return sources_df.select("*", emission_year())


def get_current_reports(
    sources_df: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Return the latest report per key with all its columns, excluding rows with a null key column."""
    return with_year(
        deduplicate_by_key(
            sources_df.filter(all_not_null(*REPORT_KEY)),
            REPORT_KEY,
            PRECEDENCE_COLUMNS,
            count_as,
        )
    )


def write_current_reports(
    sources_df: DataFrame,
    warehouse: Warehouse,
    table: str = REPORTS_TABLE,
    count_as: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the latest report per key, and ``<table>_unkeyed`` with the null-key rows."""
    latest_df = deduplicate_by_key_clustered(
        with_year(sources_df.filter(all_not_null(*REPORT_KEY))),
        REPORT_KEY,
        YEAR_COLUMN,
        PRECEDENCE_COLUMNS,
        count_as,
    )
    write_reports = partial(
        warehouse.replace,
        table,
        latest_df.select(*latest_df.drop(YEAR_COLUMN).columns, YEAR_COLUMN),
        YEAR_COLUMN,
        clustered=True,
    )
    return _write_with_quarantine(sources_df, warehouse, table, write_reports)


def append_delivery(
    delivery_df: DataFrame, warehouse: Warehouse, name: str = "facility_delivery"
) -> DataFrame:
    """Append reports with new keys. Existing rows are never modified, so reruns are idempotent."""
    valid_df = with_year(delivery_df.filter(all_not_null(*REPORT_KEY)))
    append_reports = partial(
        append_new_keys,
        warehouse,
        REPORTS_TABLE,
        valid_df,
        REPORT_KEY,
        YEAR_COLUMN,
        PRECEDENCE_COLUMNS,
    )
    return _write_with_quarantine(delivery_df, warehouse, name, append_reports)


def ingest_delivery(
    delivery_df: DataFrame, warehouse: Warehouse, name: str = "facility_delivery"
) -> DataFrame:
    """Append a delivery, creating the table if needed, and return load metrics by gas and year.

    Columns are matched by name, and missing columns are filled with nulls. Rows with a null key column are
    quarantined in ``<name>_unkeyed``. ``rows_added`` comes from the table's row counts before and after the append.
    """
    delivery_df = conform_to_schema(delivery_df, SCHEMAS["sector_sources"])
    snapshots = {"delivered": with_year(delivery_df)}
    if warehouse.has(REPORTS_TABLE):
        snapshots["before"] = read_affected_partitions(
            warehouse, REPORTS_TABLE, snapshots["delivered"], YEAR_COLUMN
        )
    append_delivery(delivery_df, warehouse, name)
    snapshots["after"] = read_affected_partitions(
        warehouse, REPORTS_TABLE, snapshots["delivered"], YEAR_COLUMN
    )

    combined_df = union_by_name(
        df.withColumn("state", F.lit(label)) for label, df in snapshots.items()
    )
    state = F.col("state")
    delivered_count, before_count, after_count = (
        F.count_if(state == label) for label in ("delivered", "before", "after")
    )
    quarantined_count = F.count_if((state == "delivered") & ~all_not_null(*REPORT_KEY))
    summary_df = combined_df.groupBy("gas", YEAR_COLUMN).agg(
        delivered_count.alias("rows_delivered"),
        quarantined_count.alias("rows_set_aside"),
        (after_count - before_count).alias("rows_added"),
        (delivered_count - quarantined_count - (after_count - before_count)).alias(
            "rows_skipped"
        ),
        after_count.alias("rows_after"),
        F.sum(F.when(state == "after", F.col("emissions_quantity"))).alias(
            "emission_tonnes"
        ),
    )
    return summary_df.filter(F.col("rows_delivered") > 0)


def merge_release(release_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a release into the reports table and return the table with the ``action`` taken on each report.

    New keys are ``inserted``. Existing keys are ``updated``, or skipped as ``stale`` if the incoming
    version is older. Reports absent from the release are ``kept``.
    """
    incoming_df = get_current_reports(release_df)
    existing_df = read_affected_partitions(
        warehouse, REPORTS_TABLE, with_year(release_df), YEAR_COLUMN, REPORT_KEY
    )
    # Wrap the date in a struct so that null dates sort lowest and a null struct means the join found no match.
    version = F.struct("modified_date")
    stored_version = F.col("stored_version")
    action = (
        F.when(stored_version.isNull(), "inserted")
        .when(version < stored_version, "stale")
        .otherwise("updated")
    )
    # Force a sort-merge join: the keys compress so well that Spark would otherwise broadcast millions of rows.
    joined_df = incoming_df.join(
        existing_df.select(*REPORT_KEY, version.alias("stored_version")).hint("merge"),
        REPORT_KEY,
        "left",
    )
    write_changes = partial(
        warehouse.replace,
        RELEASE_CHANGES_TABLE,
        joined_df.select(*incoming_df.columns, action.alias("action")),
    )
    changes_df = _write_with_quarantine(release_df, warehouse, RELEASE, write_changes)

    merged_df = upsert(
        warehouse,
        REPORTS_TABLE,
        changes_df.filter(F.col("action") != "stale").drop("action"),
        REPORT_KEY,
        YEAR_COLUMN,
    )
    merged_df = merged_df.select(*REPORT_KEY, *merged_df.drop(*REPORT_KEY).columns)
    return size_aware_join(
        merged_df, changes_df.select(*REPORT_KEY, "action"), REPORT_KEY
    ).fillna({"action": "kept"})


def merge_landed_release(
    zone: LandingZone, warehouse: Warehouse, raw: RawTables
) -> DataFrame:
    """Upsert the valid facility files from a landing zone and report the status of every file.

    If the reports table does not exist, it is first initialized from the raw facility rows.
    """

    def ensure_table() -> None:
        if not warehouse.has(REPORTS_TABLE):
            write_current_reports(raw["sector_sources"], warehouse)

    _, release_df = run_concurrently(
        warehouse.spark, [ensure_table, partial(load_release, zone, warehouse)]
    )
    return merge_release(release_df, warehouse)


def clean_facility_rows(sources_df: DataFrame) -> DataFrame:
    """Return distinct facility rows with a non-null country, gas, start time and quantity, clustered by year."""
    return repartition_and_reduce(
        with_year(_filter_complete_rows(sources_df)),
        ["source_id"],
        YEAR_COLUMN,
        lambda df, _: df.distinct(),
    )


def get_latest_year(sources_df: DataFrame) -> int | None:
    """Return the latest year among the complete facility rows, or None if there are none."""
    return _filter_complete_rows(sources_df).agg(F.year(F.max("start_time"))).first()[0]


def write_year_partitions(
    sources_df: DataFrame, warehouse: Warehouse, year: int | None = None
) -> DataFrame:
    """Write cleaned rows partitioned by year, overwriting the whole table or only the given year's partition."""
    if year is None:
        return warehouse.replace(
            CLEANED_TABLE, clean_facility_rows(sources_df), YEAR_COLUMN, clustered=True
        )
    cleaned_df = clean_facility_rows(
        sources_df.filter(in_years("start_time", year, year))
    )
    return warehouse.replace_partitions(
        CLEANED_TABLE, cleaned_df, YEAR_COLUMN, clustered=True
    )


def summarize_by_year(df: DataFrame) -> DataFrame:
    """Return the row count, distinct facility count and total tonnes by year, sector and gas."""
    return df.groupBy(YEAR_COLUMN, "sector", "gas").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_id").alias("facility_count"),
        F.sum("emissions_quantity").alias("emission_tonnes"),
    )


def summarize_load(
    before_df: DataFrame, loaded_df: DataFrame, final_df: DataFrame
) -> DataFrame:
    """Compare the pre-load, post-load and final snapshots of the table by gas and year."""
    snapshots = {"before": before_df, "loaded": loaded_df, "final": final_df}
    combined_df = union_by_name(
        df.withColumn("state", F.lit(label)) for label, df in snapshots.items()
    )
    row_counts = {label: F.count_if(F.col("state") == label) for label in snapshots}
    return (
        combined_df.filter(all_not_null("gas", YEAR_COLUMN))
        .groupBy("gas", YEAR_COLUMN)
        .agg(
            row_counts["before"].alias("rows_before"),
            (row_counts["loaded"] - row_counts["before"]).alias("rows_added"),
            row_counts["final"].alias("rows_after"),
            F.sum(F.when(F.col("state") == "final", F.col("emissions_quantity"))).alias(
                "emission_tonnes"
            ),
        )
    )


def _filter_complete_rows(sources_df: DataFrame) -> DataFrame:
    return sources_df.filter(
        all_not_null("iso3_country", "gas", "start_time", "emissions_quantity")
    )


def _write_with_quarantine(
    sources_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_valid: Callable[[], DataFrame],
) -> DataFrame:
    """Run ``write_valid`` while concurrently quarantining null-key rows in ``<name>_unkeyed``."""
    write_quarantine = partial(
        warehouse.replace,
        f"{name}_unkeyed",
        sources_df.filter(~all_not_null(*REPORT_KEY)),
    )
    return run_concurrently(warehouse.spark, [write_valid, write_quarantine])[0]
