"""Decompose a country's year-over-year emissions change into economic activity, weather and policy.

Emissions are GDP times carbon intensity, so a change is exactly the change in GDP at the two years'
mean intensity plus the change in intensity at their mean GDP (Sun, "Changes in energy consumption
and energy intensity: a complete decomposition model", 1998). The first term is activity. Within the
second, weather is the part explained by the country's own temperature sensitivity. The residual is
labelled policy: efficiency, the fuel mix, and anything else that changes emissions per dollar.

This is an accounting identity, not proof of causation. GDP is in current dollars, so inflation counts as activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.trends import previous_year_value, yearly_change
from airledger.analytics.weather import temperature_sensitivity
from airledger.functions.values import all_not_null
from airledger.plans.facts import FACT_KEY, TOTAL_COLUMN

CAUSES = ("activity", "weather", "policy", "unexplained")


def attribute_changes(facts: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Return one row per country-year with prior-year data, with components that sum to ``change_mtco2``.

    A component is null if its input is missing. Without temperatures, policy includes the weather effect.
    Without a positive GDP in both years the whole change is unexplained. ``main_cause`` is the largest
    component in the direction of the change, and ``renewable_change_pct`` is included as
    independent evidence for the policy component.
    """
    yearly = facts.select(*FACT_KEY, TOTAL_COLUMN, "gdp_usd", "renewable_pct").join(
        temperatures, FACT_KEY, "left"
    )
    yearly = yearly.withColumn(
        "intensity", F.when(F.col("gdp_usd") > 0, F.try_divide(TOTAL_COLUMN, "gdp_usd"))
    )
    mean_intensity = (F.col("intensity") + previous_year_value("intensity")) / 2
    changes = yearly.select(
        *FACT_KEY,
        yearly_change(TOTAL_COLUMN).alias("change_mtco2"),
        (yearly_change("gdp_usd") * mean_intensity).alias("activity_mtco2"),
        yearly_change("temperature_k").alias("temperature_change_k"),
        yearly_change("renewable_pct").alias("renewable_change_pct"),
    ).filter(all_not_null("change_mtco2"))

    change = F.col("change_mtco2")
    temperature_change = F.col("temperature_change_k")
    intensity_effect = change - F.col("activity_mtco2")
    # Fit on first differences instead of levels to avoid spurious correlation between emissions and warming trends.
    has_inputs = all_not_null("activity_mtco2", "temperature_change_k")
    sensitivity = temperature_sensitivity(
        F.when(has_inputs, temperature_change), F.when(has_inputs, intensity_effect)
    )
    components = changes.withColumn(
        "weather_mtco2", F.when(has_inputs, sensitivity * temperature_change)
    ).withColumns(
        {
            "policy_mtco2": intensity_effect - F.zeroifnull("weather_mtco2"),
            "unexplained_mtco2": F.when(F.isnull("activity_mtco2"), change),
        }
    )

    contributions = {
        cause: F.col(f"{cause}_mtco2") * F.signum(change) for cause in CAUSES
    }
    largest = F.greatest(*contributions.values())
    main_cause = F.when(
        change != 0,
        F.coalesce(
            *(F.when(contributions[cause] == largest, cause) for cause in CAUSES)
        ),
    )
    return components.select(
        *FACT_KEY,
        "change_mtco2",
        *(f"{cause}_mtco2" for cause in CAUSES),
        main_cause.alias("main_cause"),
        "temperature_change_k",
        "renewable_change_pct",
    )
