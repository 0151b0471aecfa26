"""Facility-level analyses. Each first aggregates reporting periods to facility-years.

``sources`` is not deduplicated here. To count only the latest version of each report,
apply :func:`~airledger.plans.facility_store.get_current_reports` first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year
from airledger.functions.values import all_not_null, normalize_label
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join, with_group_aggregates
from airledger.operators.ranking import top_per_group

# Default grouping keys for comparing facilities.
MARKET_KEYS = ["iso3_country", "sector", "emission_year"]

# The confidence ratings, from lowest to highest.
CONFIDENCE_RATINGS = ["very low", "low", "medium", "high", "very high"]

# HyperLogLog sketches use 2 ** 14 registers, for a standard error under 1%.
_SKETCH_BITS = 14

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def aggregate_facility_years(
    sources: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute ``emission_tonnes`` and ``row_count`` per facility, year and ``group_keys``, ignoring null quantities."""
    return (
        sources.filter(all_not_null("start_time", "emissions_quantity"))
        .groupBy(*group_keys, emission_year(), "source_id")
        .agg(
            F.sum("emissions_quantity").alias("emission_tonnes"),
            F.count("*").alias("row_count"),
        )
    )


def top_facilities(sources: DataFrame, gas: str = "co2", count: int = 10) -> DataFrame:
    """Return the top-emitting facilities per country, sector and year, with their share of the group total."""
    facilities = aggregate_facility_years(
        _filter_facility_reports(sources, gas), ["iso3_country", "sector"]
    )
    top = top_per_group(
        facilities,
        MARKET_KEYS,
        [F.round("emission_tonnes", 3).desc(), "source_id"],
        count,
    )
    totals = facilities.groupBy(*MARKET_KEYS).agg(
        F.sum("emission_tonnes").alias("group_tonnes")
    )
    share = F.try_divide(100 * F.col("emission_tonnes"), "group_tonnes").alias(
        "share_pct"
    )
    return top.join(totals, MARKET_KEYS).select(
        *MARKET_KEYS, "position", "source_id", "emission_tonnes", share
    )


def turnover(sources: DataFrame, gas: str = "co2") -> DataFrame:
    """Split the year-over-year change per country and sector into new, dropped and continuing facilities.

    ``change_tonnes`` is ``new_tonnes`` minus ``gone_tonnes`` plus ``continuing_change_tonnes``. The first
    two may only reflect a change in coverage; the last is a like-for-like comparison.
    """
    facilities = aggregate_facility_years(
        _filter_facility_reports(sources, gas), ["iso3_country", "sector"]
    )
    # Each facility-year is used twice: as this year's current value and as the next year's previous value.
    exploded = facilities.withColumn("ahead", F.explode(F.lit([0, 1])))
    pairs = exploded.withColumn(
        "emission_year", F.col("emission_year") + F.col("ahead")
    ).groupBy(*MARKET_KEYS, "source_id")
    tonnes = F.col("tonnes")
    previous_tonnes = F.col("earlier")
    pairs = pairs.agg(
        F.max(F.when(F.col("ahead") == 0, F.col("emission_tonnes"))).alias("tonnes"),
        F.max(F.when(F.col("ahead") == 1, F.col("emission_tonnes"))).alias("earlier"),
    )
    changes = pairs.groupBy(*MARKET_KEYS).agg(
        F.count_if(previous_tonnes.isNull()).alias("new_count"),
        F.count_if(tonnes.isNull()).alias("gone_count"),
        F.zeroifnull(F.sum(F.when(previous_tonnes.isNull(), tonnes))).alias(
            "new_tonnes"
        ),
        F.zeroifnull(F.sum(F.when(tonnes.isNull(), previous_tonnes))).alias(
            "gone_tonnes"
        ),
        F.zeroifnull(F.sum(tonnes - previous_tonnes)).alias("continuing_change_tonnes"),
        F.sum(F.zeroifnull(tonnes) - F.zeroifnull(previous_tonnes)).alias(
            "change_tonnes"
        ),
        ((F.count(tonnes) > 0) & (F.count(previous_tonnes) > 0)).alias(
            "has_both_years"
        ),
    )
    return changes.filter("has_both_years").drop("has_both_years")


def intensity_outliers(
    sources: DataFrame, gas: str = "co2", factor: float = 1.25
) -> DataFrame:
    """Return facility-years whose emissions per unit of activity exceed ``factor`` times their peer group's.

    Peers have the same subsector, type, unit of activity and year. ``excess_tonnes`` is what the
    facility would have saved at the group's pooled intensity.
    """
    peer_keys = [
        "sector",
        "subsector",
        "source_type",
        "activity_units",
        "emission_year",
    ]
    tonnes = F.col("emission_tonnes")
    activity = F.col("activity")
    facilities = (
        sources.filter((F.col("gas") == gas) & (activity > 0))
        .filter(
            all_not_null(
                "source_id",
                "subsector",
                "source_type",
                "activity_units",
                "start_time",
                "emissions_quantity",
            )
        )
        .select("*", emission_year())
        .groupBy(*peer_keys, "source_id")
        .agg(
            F.sum("emissions_quantity").alias("emission_tonnes"),
            F.sum(activity).alias("activity"),
        )
        .withColumn("intensity", tonnes / activity)
    )
    peer_intensity = F.col("peer_intensity")
    return (
        with_group_aggregates(
            facilities, peer_keys, peer_intensity=F.sum(tonnes) / F.sum(activity)
        )
        .filter((peer_intensity > 0) & (F.col("intensity") > factor * peer_intensity))
        .withColumn("excess_tonnes", tonnes - peer_intensity * activity)
    )


def by_confidence(sources: DataFrame, confidence: DataFrame) -> DataFrame:
    """Aggregate emissions by each facility-year's lowest confidence rating, or ``unrated`` if it has none."""
    join_keys = ["source_id", "emission_year", "sector"]
    rating_scale = F.lit(CONFIDENCE_RATINGS)
    ratings = (
        confidence.select(
            "*",
            emission_year(),
            F.array_position(rating_scale, normalize_label("capacity")).alias("level"),
        )
        .filter(F.col("level") > 0)
        .groupBy(*join_keys)
        .agg(F.element_at(rating_scale, F.min("level").cast("int")).alias("rating"))
    )
    facilities = aggregate_facility_years(
        sources.filter(all_not_null("gas")), ["sector", "gas"]
    )
    # Force a sort-merge join: ratings compress so well that Spark would otherwise broadcast millions of rows.
    rated = facilities.join(ratings.hint("merge"), join_keys, "left")
    return (
        rated.fillna({"rating": "unrated"})
        .groupBy("sector", "gas", "emission_year", "rating")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("source_id").alias("facility_count"),
            F.sum("emission_tonnes").alias("emission_tonnes"),
        )
    )


def approximate_percentiles(sources: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of yearly facility emissions per peer group."""
    quantiles = {"p05_tonnes": 0.05, "p50_tonnes": 0.5, "p95_tonnes": 0.95}
    peer_keys = ["sector", "subsector", "gas"]
    estimates = F.percentile_approx(
        "emission_tonnes", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    facilities = aggregate_facility_years(
        sources.filter(all_not_null("source_id", "subsector", "gas")), peer_keys
    )
    return facilities.groupBy(*peer_keys, "emission_year").agg(
        F.count("*").alias("facility_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def approximate_counts(sources: DataFrame, ownership: DataFrame) -> DataFrame:
    """Estimate distinct facility and owner counts by sector and year. Null keys mark rollup subtotals.

    HyperLogLog sketches are built once per sector and year, then merged for the subtotals.
    """
    group_keys = ["sector", "emission_year"]
    reports = sources.filter(all_not_null("source_id", "start_time")).select(
        "sector", emission_year(), "source_id"
    )
    facilities = reports.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("source_id", _SKETCH_BITS).alias("facilities"),
    )
    # Hashing avoids shuffling long names, and ensures that the sketch also counts empty strings.
    owner_hash = F.xxhash64("parent_name").alias("owner")
    stakes = ownership.filter(all_not_null("parent_name")).select(
        "sector", "source_id", owner_hash
    )
    owners = skew_aware_join(
        reports.distinct(), stakes.distinct(), ["source_id", "sector"], "inner"
    )
    owners = owners.groupBy(*group_keys).agg(
        F.hll_sketch_agg("owner", _SKETCH_BITS).alias("owners")
    )
    estimates = [
        F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg(name, True))).alias(
            f"approx_{name}"
        )
        for name in ("facilities", "owners")
    ]
    return (
        union_by_name([facilities, owners])
        .rollup(*group_keys)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def _filter_facility_reports(sources: DataFrame, gas: str) -> DataFrame:
    return sources.filter(
        (F.col("gas") == gas) & all_not_null("source_id", "iso3_country")
    )
