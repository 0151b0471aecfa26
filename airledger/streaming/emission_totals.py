"""Incremental yearly totals over a stream of facility reports, where revisions supersede earlier values.

A change log stores every report that was the latest version on arrival. Each batch looks up only its own
facility-years, retracts their previous contribution to the totals, and adds the new one.
Both tables are partitioned by year, and the log is sorted by facility, so a batch skips data outside its range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.values import all_not_null
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import read_affected_partitions
from airledger.plans.facility_store import (
    REPORT_KEY,
    PRECEDENCE_COLUMNS,
    YEAR_COLUMN,
    with_year,
)
from airledger.sources.scratch import checkpoint
from airledger.sources.warehouse import Warehouse

REPORT_LOG_TABLE = "facility_report_log"
TOTALS_TABLE = "running_emission_totals"

_FACILITY_YEAR_KEY = ["source_id", "gas", YEAR_COLUMN]
_GROUP_KEY = ["iso3_country", "gas", YEAR_COLUMN]

# Sum tonnes as decimals so that retracting a huge value leaves no floating-point error in a small total.
# Any residual that the decimal type cannot represent (zero for typical values) is summed separately.
_QUANTITY_TYPE = "decimal(28, 9)"
_SUM_TYPE = "decimal(38, 9)"


def update_totals(batch: DataFrame, warehouse: Warehouse) -> None:
    """Apply a batch of reports to the totals and the change log."""
    if warehouse.is_done(REPORT_LOG_TABLE):
        return
    reports = with_year(
        batch.filter(all_not_null(*REPORT_KEY)).select(
            *REPORT_KEY, F.struct(*PRECEDENCE_COLUMNS).alias("report")
        )
    )
    existing_reports = reports.limit(0)
    if warehouse.has(REPORT_LOG_TABLE):
        min_id, max_id = reports.agg(F.min("source_id"), F.max("source_id")).first()
        report_log = read_affected_partitions(
            warehouse, REPORT_LOG_TABLE, reports, YEAR_COLUMN
        ).filter(F.col("source_id").between(min_id, max_id))
        existing_reports = skew_aware_join(
            report_log,
            reports.select(*_FACILITY_YEAR_KEY).distinct(),
            _FACILITY_YEAR_KEY,
            "left_semi",
        )
    versions = union_by_name(
        [reports, existing_reports.withColumn("before", F.col("report"))]
    ).groupBy(*REPORT_KEY, YEAR_COLUMN)
    versions = checkpoint(
        versions.agg(F.max("before").alias("before"), F.max("report").alias("report"))
    )

    contributions = [
        _signed_contribution(versions, "report", 1),
        _signed_contribution(versions, "before", -1),
    ]
    if warehouse.has(TOTALS_TABLE):
        contributions.append(
            read_affected_partitions(warehouse, TOTALS_TABLE, reports, YEAR_COLUMN)
        )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in contributions[0].columns
        if name not in _GROUP_KEY
    ]
    # Publish the log last so that a replay of an unfinished batch sees the same log and produces the same result.
    warehouse.replace_partitions(
        TOTALS_TABLE,
        union_by_name(contributions).groupBy(*_GROUP_KEY).agg(*sum_exprs),
        YEAR_COLUMN,
    )
    changed_reports = versions.filter(
        ~F.col("report").eqNullSafe(F.col("before"))
    ).drop("before")
    sorted_reports = changed_reports.repartitionByRange(
        YEAR_COLUMN, "source_id"
    ).sortWithinPartitions(YEAR_COLUMN, "source_id")
    warehouse.append(REPORT_LOG_TABLE, sorted_reports, YEAR_COLUMN, clustered=True)


def format_totals(totals: DataFrame) -> DataFrame:
    """Return current report counts, facility counts and tonnes by country, gas and year from the stored totals."""
    tonnes = F.when(
        F.col("figure_count") > 0,
        F.col("exact_tonnes").cast("double") + F.col("other_tonnes"),
    )
    active_totals = totals.filter(F.col("report_count") > 0)
    return active_totals.select(
        *_GROUP_KEY, "report_count", "facility_count", tonnes.alias("emission_tonnes")
    )


def _signed_contribution(
    versions: DataFrame, version_column: str, sign: int
) -> DataFrame:
    """Aggregate one version of the reports into a delta for the totals. A ``sign`` of -1 produces a retraction."""
    reports = versions.select(*_FACILITY_YEAR_KEY, f"{version_column}.*").filter(
        all_not_null("iso3_country")
    )
    quantity = sign * F.col("emissions_quantity")
    decimal_quantity = F.zeroifnull(quantity.try_cast(_QUANTITY_TYPE))
    return reports.groupBy(*_GROUP_KEY).agg(
        (sign * F.count("*")).alias("report_count"),
        (sign * F.count_distinct("source_id")).alias("facility_count"),
        (sign * F.count(quantity)).alias("figure_count"),
        F.sum(decimal_quantity).cast(_SUM_TYPE).alias("exact_tonnes"),
        F.zeroifnull(F.sum(quantity - decimal_quantity.cast("double"))).alias(
            "other_tonnes"
        ),
    )
