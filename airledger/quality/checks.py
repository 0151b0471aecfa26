"""Generic data quality checks: unique keys, required columns and valid measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.values import all_not_null
from airledger.operators.dealing import repartition_and_reduce
from airledger.operators.frames import union_by_name
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Check

# Expected unique key of each raw table. Not enforced at load time.
RAW_KEYS = {
    "national_totals": ["country", "year"],
    "sector_country": ["iso3_country", "subsector", "gas", "start_time"],
    "sector_sources": ["source_id", "gas", "start_time"],
    "sector_ownership": ["source_id", "parent_name"],
}

# Raw measures that should be non-null and non-negative.
RAW_MEASURES = {
    "national_totals": ["emissions_mtco2"],
    "indicator_emissions": [
        "co2_kt",
        "co2_per_capita",
        "methane_kt",
        "nitrous_oxide_kt",
    ],
    "indicator_context": ["gdp_usd", "population", "energy_use_pc", "renewable_pct"],
    "sector_country": ["emissions_quantity"],
    "sector_sources": ["emissions_quantity", "activity", "capacity"],
    "sector_ownership": ["overall_share_percent"],
}

# Columns that must be non-null for a facility row to be usable.
REQUIRED_FACILITY_COLUMNS = (
    "source_id",
    "iso3_country",
    "subsector",
    "start_time",
    "gas",
    "emissions_quantity",
)


class DataCheckError(Exception):
    """Raised when written data fails a quality check and is not published."""


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain nulls.

    Keys are nearly unique, so the aggregation holds about one key per row in memory.
    Partitions are therefore sized by row count.
    """

    def find_duplicates(
        partitioned: DataFrame, partition_columns: list[str]
    ) -> DataFrame:
        counts = partitioned.groupBy(*keys, *partition_columns).agg(
            F.count("*").alias("occurrences")
        )
        return counts.filter(F.col("occurrences") > 1)

    return repartition_and_reduce(
        rows.filter(all_not_null(*keys)), keys, None, find_duplicates
    )


def find_rows_with_nulls(rows: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``null_columns``."""
    null_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in required_columns)
    )
    return rows.filter(~all_not_null(*required_columns)).withColumn(
        "null_columns", null_columns
    )


def summarize_key_quality(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether the key is non-null and unique, using a single table scan."""
    occurrences = F.col("count")
    key_not_null = all_not_null(*keys)
    summary = (
        rows.groupBy(*keys)
        .count()
        .agg(
            F.zeroifnull(F.sum(occurrences)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(~key_not_null, occurrences))).alias(
                "null_key_rows"
            ),
            F.count_if(key_not_null & (occurrences > 1)).alias("repeated_keys"),
        )
    )
    return summary.withColumn(
        "passed", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
    )


def require_unique_key(*keys: str) -> Check:
    """Return a warehouse check that blocks publishing a table with null or duplicate keys."""

    def check(rows: DataFrame) -> None:
        summary = summarize_key_quality(rows, keys).first()
        if not summary.passed:
            raise DataCheckError(
                f"Key {', '.join(keys)}: {summary.null_key_rows} rows with a null, {summary.repeated_keys} repeated"
            )

    return check


def summarize_measure_quality(
    rows: DataFrame, columns: Sequence[str], max_null_pct: float = 5
) -> DataFrame:
    """Count nulls and negative values, returning one row per column.

    A column passes if it has no negative values and at most ``max_null_pct`` percent nulls.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.col(name) < 0).alias("negative_count"),
        )
        for name in columns
    ]
    within_null_threshold = 100 * F.col("null_count") <= max_null_pct * F.col(
        "row_count"
    )
    return (
        rows.agg(F.array(*column_stats).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("null_rate", F.try_divide("null_count", "row_count"))
        .withColumn("passed", within_null_threshold & (F.col("negative_count") == 0))
    )


def union_table_results(
    results: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union one check's results for several tables, labeling each row with its table name."""
    return union_by_name(
        result.select(F.lit(name).alias(label_column), "*")
        for name, result in results.items()
    )


def quality_report(raw: RawTables, max_null_pct: float = 5) -> DataFrame:
    """Report null and negative counts for every raw measure, scanning each table once."""
    return union_table_results(
        {
            name: summarize_measure_quality(raw[name], columns, max_null_pct)
            for name, columns in RAW_MEASURES.items()
        }
    )
