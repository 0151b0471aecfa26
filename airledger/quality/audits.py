"""Lineage, completeness and consistency audits for the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year, month_start
from airledger.functions.values import all_not_null, normalize_label
from airledger.ingest.weather import VARIABLES, flatten_grids
from airledger.operators.joins import skew_aware_join, with_group_aggregates
from airledger.operators.products import compute_join_sizes
from airledger.plans import facts, staging
from airledger.sources.schemas import FACILITY_SECTORS
from airledger.sources.tables import RawTables


def trace_lineage(inventory: DataFrame, gas: str = "co2") -> DataFrame:
    """Summarize each source file's contribution to emissions by country, sector and year."""
    group_keys = ["iso3_country", "sector", "emission_year"]
    contributions = (
        inventory.filter(
            (F.col("gas") == gas)
            & all_not_null("iso3_country", "start_time", "emissions_quantity")
        )
        .select("*", emission_year())
        .groupBy(*group_keys, "_source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("emissions_quantity").alias("emission_tonnes"),
            F.max("modified_date").alias("last_modified"),
        )
    )
    return with_group_aggregates(contributions, group_keys, file_count=F.count("*"))


def missing_totals(national_totals: DataFrame) -> DataFrame:
    """Flag country-years whose total is ``missing`` or ``zero``. Missing totals are excluded from the fact tables."""
    total = F.max("emissions_mtco2")
    flag = F.when(total.isNull(), "missing").when(total == 0, "zero")
    return (
        national_totals.filter(all_not_null("country", "year"))
        .groupBy(
            F.col("country").alias("country_name"), F.col("year").alias("emission_year")
        )
        .agg(flag.alias("flag"), F.count("*").alias("row_count"))
        .filter(all_not_null("flag"))
    )


def facility_coverage(raw: RawTables) -> DataFrame:
    """Compare inventory totals with summed facility emissions. Low ``coverage`` indicates missing facility data."""
    keys = ["iso3_country", "sector", "subsector", "gas", "emission_year"]

    def group_emissions(kind: str):
        df = raw.sector(kind, *FACILITY_SECTORS)
        df = df.filter(
            all_not_null(
                "iso3_country", "subsector", "gas", "start_time", "emissions_quantity"
            )
        )
        return df.select("*", emission_year()).groupBy(*keys)

    tonnes = F.sum("emissions_quantity")
    country_totals = group_emissions("country").agg(tonnes.alias("country_tonnes"))
    facility_totals = group_emissions("sources").agg(
        tonnes.alias("facility_tonnes"),
        F.count_distinct("source_id").alias("facility_count"),
    )
    return (
        country_totals.join(facility_totals, keys, "full")
        .fillna({"facility_count": 0})
        .withColumn("coverage", F.try_divide("facility_tonnes", "country_tonnes"))
    )


def unknown_country_codes(raw: RawTables, gas: str = "co2") -> DataFrame:
    """Find inventory country codes missing from the indicators. Their emissions are excluded from the fact tables.

    ``likely_code`` is a known code that differs only in case or surrounding whitespace.
    """
    inventory_codes = (
        raw["sector_country"]
        .groupBy("iso3_country")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.when(F.col("gas") == gas, F.col("emissions_quantity"))).alias(
                "emission_tonnes"
            ),
        )
    )
    known_codes = (
        raw["indicator_context"]
        .select(F.col("iso3_code").alias("iso3_country"))
        .distinct()
    )
    normalized_code = normalize_label("iso3_country").alias("spelling")
    likely_codes = known_codes.groupBy(normalized_code).agg(
        F.min("iso3_country").alias("likely_code")
    )
    unknown_codes = inventory_codes.join(known_codes, "iso3_country", "left_anti")
    return skew_aware_join(
        unknown_codes.select("*", normalized_code), likely_codes, ["spelling"]
    ).drop("spelling")


def fact_fan_out(raw: RawTables) -> DataFrame:
    """Find country-years where join fan-out duplicates totals in the wide fact table, with row counts per input.

    Only join keys are read, so this computes the table's size at a fraction of the cost of building it.
    """
    inputs = facts.build_fan_out_inputs(staging.build_all_models(raw))
    row_counts = [
        F.col("counts")[index].alias(f"{name}_rows")
        for index, name in enumerate(inputs)
    ]
    return (
        compute_join_sizes(list(inputs.values()), facts.ISO3_YEAR_KEY)
        .select(
            *facts.ISO3_YEAR_KEY, *row_counts, F.col("joined_rows").alias("fact_rows")
        )
        .filter(F.col("fact_rows") > F.col("total_rows"))
    )


def revision_impact(sources: DataFrame) -> DataFrame:
    """Compare the latest facility emissions with their first published values, by sector, gas and year."""
    version = F.struct("modified_date", "emissions_quantity")
    # Break ties on modified_date by taking the larger quantity, as for the latest version.
    first_version = F.min(
        F.struct("modified_date", F.negative("emissions_quantity").alias("negated"))
    )
    reports = (
        sources.filter(
            all_not_null(
                "source_id", "gas", "start_time", "modified_date", "emissions_quantity"
            )
        )
        .groupBy("sector", "source_id", "gas", "start_time")
        .agg(
            (-first_version["negated"]).alias("first"),
            F.max(version)["emissions_quantity"].alias("current"),
        )
    )
    change = F.col("current") - F.col("first")
    return reports.groupBy("sector", "gas", emission_year()).agg(
        F.count("*").alias("report_count"),
        F.count_if(change > 0).alias("raised_count"),
        F.count_if(change < 0).alias("lowered_count"),
        F.sum("first").alias("first_tonnes"),
        F.sum(change).alias("revision_tonnes"),
        F.try_divide(100 * F.sum(change), F.sum("first")).alias("revision_pct"),
    )


def audit_weather_files(grids: DataFrame) -> DataFrame:
    """Summarize each weather file's time range, missing months, duplicate time steps and null cell counts."""
    time_steps = grids.groupBy("file_name", "time").agg(
        F.count("*").alias("deliveries")
    )
    cell_counts = (
        flatten_grids(grids, ["file_name", "time"])
        .groupBy("file_name", "time")
        .agg(
            F.count("*").alias("cell_count"),
            *(
                F.count_if(F.isnull(name)).alias(f"missing_{name}")
                for name in VARIABLES.values()
            ),
        )
    )
    month = month_start("time")
    months_spanned = F.months_between(F.max(month), F.min(month)).cast("bigint") + 1
    # Redelivered time steps are exact duplicates, so dividing by the delivery count counts each cell once.
    deduplicated_counts = [
        F.sum(F.zeroifnull(name) / F.col("deliveries")).cast("bigint").alias(name)
        for name in cell_counts.columns[2:]
    ]
    return (
        time_steps.join(cell_counts, ["file_name", "time"], "left")
        .groupBy("file_name")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("time_steps"),
            F.sum(F.col("deliveries") - 1).alias("repeated_steps"),
            (months_spanned - F.count_distinct(month)).alias("absent_months"),
            *deduplicated_counts,
        )
    )
