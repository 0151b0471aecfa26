"""Emissions by facility owner. Owners are identified by an exact match on ``parent_name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.facilities import MARKET_KEYS, aggregate_facility_years
from airledger.functions.values import all_not_null
from airledger.operators.components import connected_components
from airledger.operators.joins import skew_aware_join, with_group_aggregates
from airledger.sources.scratch import checkpoint

FACILITY_KEYS = ["source_id", "sector"]


def attributed_emissions(sources: DataFrame, ownership: DataFrame) -> DataFrame:
    """Compute each owner's emissions by gas and year, weighted by its stakes. Stakes are not normalized to 100%."""
    facilities = aggregate_facility_years(
        sources.filter(all_not_null("gas")), ["sector", "gas", "iso3_country"]
    )
    return (
        _allocate_to_owners(facilities, ownership)
        .groupBy("parent_name", "gas", "emission_year")
        .agg(
            F.sum("owned_tonnes").alias("attributed_tonnes"),
            F.count_distinct("source_id").alias("facility_count"),
            F.count_distinct("iso3_country").alias("country_count"),
        )
    )


def concentration(
    sources: DataFrame, ownership: DataFrame, gas: str = "co2"
) -> DataFrame:
    """Compute ownership concentration per country, sector and year, using only positive emissions and stakes.

    ``concentration_index`` is the Herfindahl-Hirschman index, the sum of the owners' squared shares in
    percent: 10,000 for a single owner, and 10,000 / n for n equal ones. Unlike a count of owners it is
    robust to many small stakes.
    """
    reports = sources.filter(
        (F.col("gas") == gas)
        & (F.col("emissions_quantity") > 0)
        & all_not_null("iso3_country")
    )
    facilities = aggregate_facility_years(reports, ["iso3_country", "sector"])
    allocations = _allocate_to_owners(
        facilities, ownership.filter(F.col("overall_share_percent") > 0)
    )
    tonnes = F.col("tonnes")
    return (
        allocations.groupBy(*MARKET_KEYS, "parent_name")
        .agg(F.sum("owned_tonnes").alias("tonnes"))
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("owner_count"),
            F.sum(tonnes).alias("attributed_tonnes"),
            F.try_divide(100 * F.max(tonnes), F.sum(tonnes)).alias("largest_share_pct"),
            F.try_divide(F.sum((100 * tonnes) ** 2), F.sum(tonnes) ** 2).alias(
                "concentration_index"
            ),
        )
    )


def owner_groups(ownership: DataFrame) -> DataFrame:
    """Group owners into connected components of the co-ownership graph, each named by its minimum ``parent_name``.

    An edge from each of a facility's owners to its first in sort order gives the same components as all pairwise edges.
    """
    stakes = (
        ownership.filter(all_not_null("source_id", "parent_name"))
        .select(*FACILITY_KEYS, "parent_name")
        .distinct()
    )
    first_owners = stakes.groupBy(*FACILITY_KEYS).agg(
        F.min("parent_name").alias("first_owner")
    )
    edges = checkpoint(
        skew_aware_join(stakes, first_owners, FACILITY_KEYS, "inner")
        .groupBy("parent_name", "first_owner")
        .count()
    )
    components = connected_components(edges.drop("count")).withColumnRenamed(
        "node", "parent_name"
    )

    # Count each facility only under its first owner to avoid double counting.
    facility_count = F.sum(
        F.when(F.col("parent_name") == F.col("first_owner"), F.col("count"))
    ).alias("facilities_led")
    owners = (
        edges.groupBy("parent_name")
        .agg(facility_count)
        .join(components, "parent_name", "left")
    )
    owners = owners.select(
        "parent_name",
        F.coalesce("root", "parent_name").alias("group_name"),
        "facilities_led",
    )
    with_counts = with_group_aggregates(
        owners,
        ["group_name"],
        owner_count=F.count("*"),
        facility_count=F.sum("facilities_led"),
    )
    return with_counts.drop("facilities_led")


def _allocate_to_owners(facilities: DataFrame, ownership: DataFrame) -> DataFrame:
    """Join facilities to their owners and add ``owned_tonnes``. Stakes are deduplicated by keeping the largest."""
    stakes = (
        ownership.filter(
            all_not_null("source_id", "parent_name", "overall_share_percent")
        )
        .groupBy(*FACILITY_KEYS, "parent_name")
        .agg(F.max("overall_share_percent").alias("share"))
    )
    owned_tonnes = F.col("emission_tonnes") * F.col("share") / 100
    return skew_aware_join(facilities, stakes, FACILITY_KEYS, "inner").withColumn(
        "owned_tonnes", owned_tonnes
    )
