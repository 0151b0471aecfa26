"""Analytics jobs that run on the tables in ``data_dir``.

If ``fct_country_year`` is materialized there, jobs read it and cover the countries that it
was built for. Otherwise each job builds only the fact columns it needs from the raw tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import (
    atmosphere,
    attribution,
    dashboards,
    facilities,
    forecasts,
    owners,
    peers,
    rankings,
    relationships,
    seasons,
    sectors,
    trends,
    weather,
)
from airledger.ingest.weather import read_cells
from airledger.plans import facility_store, staging
from airledger.plans.facts import (
    SECTOR_TONNES_COLUMNS,
    TOTAL_COLUMN,
    get_latest_year,
    load_facts,
    load_totals,
)
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse


def _yearly_weather(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    indicators = RawTables.open(spark, data_dir)["indicator_emissions"]
    return weather.yearly_means(read_cells(spark, data_dir), indicators, measure)


def _get_latest_reports(raw: RawTables) -> DataFrame:
    """Return the latest version of each facility report, with only the columns that the analyses use."""
    attribute_columns = (
        "sector",
        "subsector",
        "source_type",
        "activity_units",
        "activity",
        "end_time",
    )
    reports = raw["sector_sources"].select(
        *facility_store.REPORT_KEY,
        *facility_store.PRECEDENCE_COLUMNS,
        *attribute_columns
    )
    return facility_store.get_current_reports(reports).drop(facility_store.YEAR_COLUMN)


def top_emitters(
    spark: SparkSession, data_dir: str, year: int | None = None, count: int = 10
) -> DataFrame:
    """List the countries with the highest CO2 totals in a year, by default the latest."""
    if year is None:
        year = get_latest_year(load_totals(spark, data_dir))
    top = rankings.top_emitters(load_facts(spark, data_dir), year, count)
    return top.select(
        "position", "country_name", "iso3", "region_name", "emission_year", TOTAL_COLUMN
    )


def per_capita_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by per-capita and total CO2, and compute the difference between the ranks."""
    return rankings.per_capita_rank_shift(load_facts(spark, data_dir, "co2_per_capita"))


def low_income_renewables(
    spark: SparkSession, data_dir: str, income_level: str = "Low income"
) -> DataFrame:
    """Rank each year's low-income countries by their share of renewable electricity."""
    return rankings.renewables_ranking(load_facts(spark, data_dir), income_level)


def many_plants_low_renewables(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the countries with many power plants and a low renewable share in each year."""
    return rankings.many_plants_low_renewables(
        load_facts(spark, data_dir, "power_facility_count"), count
    )


def carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by emissions per unit of GDP."""
    return rankings.carbon_intensity(load_facts(spark, data_dir))


def populous_low_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populous countries with low per-capita but substantial total emissions."""
    return rankings.populous_low_emitters(load_facts(spark, data_dir, "co2_per_capita"))


def greenhouse_gas_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum CO2, methane and nitrous oxide, and compare the country ranking with a CO2-only ranking."""
    return rankings.greenhouse_gas_mix(
        staging.indicator_emissions(RawTables.open(spark, data_dir))
    )


def emissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country's emissions trend as increasing, decreasing or flat."""
    return trends.emissions_trend(load_totals(spark, data_dir))


def renewables_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the gap in renewables between high-income and low-income countries."""
    return trends.renewables_gap(load_facts(spark, data_dir))


def steepest_yoy(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List each year's largest year-over-year increases in CO2 per capita."""
    return trends.steepest_rises(load_facts(spark, data_dir, "co2_per_capita"), count)


def yoy_anomalies(spark: SparkSession, data_dir: str, tail: float = 0.05) -> DataFrame:
    """Flag anomalous year-over-year changes in CO2 per capita."""
    return trends.anomalies(load_facts(spark, data_dir, "co2_per_capita"), tail)


def decoupling_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a country's GDP grew while its emissions did not."""
    return trends.decoupling_years(load_facts(spark, data_dir))


def compare_countries(
    spark: SparkSession, data_dir: str, countries: Sequence[str] | None = None
) -> DataFrame:
    """Compare two countries' totals, by default the top two emitters of the latest year."""
    totals = load_totals(spark, data_dir)
    if countries is None:
        top = rankings.top_emitters(totals, get_latest_year(totals), 2)
        country_by_rank = dict(top.select("position", "country_name").collect())
        countries = (
            (country_by_rank[1], country_by_rank[2])
            if len(country_by_rank) == 2
            else (None, None)
        )
    return trends.compare_countries(totals, countries)


def linear_forecast(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Extrapolate each country's linear trend by the given number of years."""
    return forecasts.linear_forecast(load_totals(spark, data_dir), years)


def forecast_backtest(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Backtest the linear forecast on each country's most recent years."""
    return forecasts.backtest(load_totals(spark, data_dir), years)


def region_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean GDP and population of each region's countries."""
    return peers.region_averages(load_facts(spark, data_dir))


def income_tier_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean CO2 per capita across income levels."""
    return peers.income_tier_per_capita(load_facts(spark, data_dir, "co2_per_capita"))


def regional_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country whose renewable share deviates most from its region's mean."""
    return peers.regional_outlier(load_facts(spark, data_dir))


def peer_z_scores(spark: SparkSession, data_dir: str, limit: float = 2) -> DataFrame:
    """Compute z-scores of CO2 per capita within each income level, and flag outliers."""
    return peers.z_scores(load_facts(spark, data_dir, "co2_per_capita"), limit)


def climate_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clusters: int = 4,
) -> DataFrame:
    """Cluster the latest year's countries by climate profile, and write counts by cluster and income level."""
    facts = load_facts(
        spark, data_dir, "co2_per_capita", *SECTOR_TONNES_COLUMNS.values()
    )
    clustered = peers.climate_clusters(
        facts, get_latest_year(load_totals(spark, data_dir)), clusters
    )
    Warehouse(spark, warehouse_dir).replace(
        "clusters_by_income", peers.clusters_by_income(clustered)
    )
    return clustered


def sector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of every country's total, for a stacked bar chart."""
    return sectors.sector_mix(
        load_facts(spark, data_dir, *SECTOR_TONNES_COLUMNS.values())
    )


def dominant_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's largest sector, with its income level and region."""
    return sectors.dominant_sector(
        load_facts(spark, data_dir, *SECTOR_TONNES_COLUMNS.values())
    )


def transport_vs_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transport and power as shares of each region's total."""
    facts = load_facts(
        spark,
        data_dir,
        SECTOR_TONNES_COLUMNS["transportation"],
        SECTOR_TONNES_COLUMNS["power"],
    )
    return sectors.transport_vs_power(facts)


def agriculture_by_income(
    spark: SparkSession, data_dir: str, heavy_above_pct: float = 25
) -> DataFrame:
    """Show the income levels at which agriculture is a large share of total emissions."""
    return sectors.agriculture_by_income(
        load_facts(spark, data_dir, SECTOR_TONNES_COLUMNS["agriculture"]),
        heavy_above_pct,
    )


def agriculture_by_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down agricultural emissions by gas, including the methane and nitrous oxide that CO2 totals omit."""
    return sectors.tonnes_by_gas(
        staging.get_sector_inventory(RawTables.open(spark, data_dir), "agriculture")
    )


def waste_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute waste emissions per facility, and the correlation between facility count and emissions."""
    return sectors.waste_per_facility(
        load_facts(
            spark, data_dir, SECTOR_TONNES_COLUMNS["waste"], "waste_facility_count"
        )
    )


def sector_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile the sum of the five sectors with the national total, within a tolerance."""
    return sectors.reconciliation(
        load_facts(spark, data_dir, *SECTOR_TONNES_COLUMNS.values()), tolerance
    )


def gdp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly GDP and total emissions correlate across countries."""
    return relationships.gdp_correlation(load_facts(spark, data_dir))


def renewables_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the statistical significance of the correlation between renewable share and CO2 per capita."""
    return relationships.renewables_significance(
        load_facts(spark, data_dir, "co2_per_capita")
    )


def owners_vs_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the number of power plant owners with the renewable share."""
    return relationships.owners_vs_renewables(
        load_facts(spark, data_dir, "power_owner_count")
    )


def power_vs_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each country's power emissions vary with its renewable share over time."""
    return relationships.power_vs_renewables(
        load_facts(spark, data_dir, SECTOR_TONNES_COLUMNS["power"])
    )


def emissions_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total emissions on population, GDP and renewables, and identify the strongest predictor."""
    return relationships.emissions_regression(load_facts(spark, data_dir))


def source_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national totals with the CO2 values in the indicator data, to detect biased inventories."""
    return relationships.source_discrepancy(load_facts(spark, data_dir, "wb_co2_kt"))


def dashboard_heat_map(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the source table for a world heat map of CO2 per capita."""
    table = dashboards.heat_map(load_facts(spark, data_dir, "co2_per_capita"))
    return Warehouse(spark, warehouse_dir).replace("dashboard_heat_map", table)


def dashboard_trend_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the source table for trend lines of industrial versus developing nations."""
    table = dashboards.trend_lines(load_facts(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace("dashboard_trend_lines", table)


def weather_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather grid to monthly temperature, precipitation and temperature anomaly per country."""
    return weather.country_months(read_cells(spark, data_dir))


def weather_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust national totals for yearly temperature variation, so that trends are comparable."""
    return weather.weather_adjusted(
        load_totals(spark, data_dir), _yearly_weather(spark, data_dir, "temperature_k")
    )


def degree_days(
    spark: SparkSession, data_dir: str, base_celsius: float = 18
) -> DataFrame:
    """Compute yearly heating and cooling degree days per country, to identify weather-driven fuel use."""
    return weather.degree_days(read_cells(spark, data_dir), base_celsius)


def renewables_vs_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each country's variation in renewable electricity is associated with precipitation."""
    precipitation = _yearly_weather(spark, data_dir, "precipitation_m")
    return weather.renewables_vs_rainfall(load_facts(spark, data_dir), precipitation)


def power_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each power plant's monthly CO2 to local temperature."""
    plants = RawTables.open(spark, data_dir).sector("sources", "power")
    return weather.plant_sensitivity(
        plants, read_cells(spark, data_dir, distinct=False)
    )


def emission_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's year-over-year emissions change into economic activity, weather and policy."""
    temperatures = _yearly_weather(spark, data_dir, "temperature_k")
    return attribution.attribute_changes(load_facts(spark, data_dir), temperatures)


def atmospheric_validation(
    spark: SparkSession, data_dir: str, limit: float = 2
) -> DataFrame:
    """Flag countries whose measured pollutant concentration is far above or below what their inventory predicts."""
    return atmosphere.validate_inventories(
        RawTables.open(spark, data_dir), read_cells(spark, data_dir), limit
    )


def top_facilities(
    spark: SparkSession, data_dir: str, gas: str = "co2", count: int = 10
) -> DataFrame:
    """List the top-emitting facilities in each country, sector and year."""
    return facilities.top_facilities(
        RawTables.open(spark, data_dir)["sector_sources"], gas, count
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facility emissions by calendar month to show seasonality."""
    return seasons.seasonal_profile(RawTables.open(spark, data_dir)["sector_sources"])


def monthly_inventory(
    spark: SparkSession, data_dir: str, gas: str = "co2"
) -> DataFrame:
    """Disaggregate each yearly sector inventory into months, weighted by its facilities' monthly reports."""
    raw = RawTables.open(spark, data_dir)
    return seasons.monthly_inventory(
        raw["sector_country"], _get_latest_reports(raw), gas
    )


def facility_turnover(
    spark: SparkSession, data_dir: str, gas: str = "co2"
) -> DataFrame:
    """Split year-over-year emissions changes into new, dropped and continuing facilities."""
    return facilities.turnover(
        _get_latest_reports(RawTables.open(spark, data_dir)), gas
    )


def facility_intensity(
    spark: SparkSession, data_dir: str, gas: str = "co2", factor: float = 1.25
) -> DataFrame:
    """Find the facilities whose emissions intensity is well above their peer group's."""
    return facilities.intensity_outliers(
        _get_latest_reports(RawTables.open(spark, data_dir)), gas, factor
    )


def emissions_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sector's facility emissions by confidence rating."""
    raw = RawTables.open(spark, data_dir)
    return facilities.by_confidence(raw["sector_sources"], raw["sector_confidence"])


def approx_emission_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of yearly facility emissions, to show whether some emit far more than their peers."""
    return facilities.approximate_percentiles(
        RawTables.open(spark, data_dir)["sector_sources"]
    )


def approx_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facility and owner counts per sector and year, with subtotals."""
    raw = RawTables.open(spark, data_dir)
    return facilities.approximate_counts(raw["sector_sources"], raw["sector_ownership"])


def owner_attributed_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute facility emissions to owners by their stakes."""
    raw = RawTables.open(spark, data_dir)
    return owners.attributed_emissions(raw["sector_sources"], raw["sector_ownership"])


def owner_concentration(
    spark: SparkSession, data_dir: str, gas: str = "co2"
) -> DataFrame:
    """Measure the ownership concentration of each country's sector emissions."""
    raw = RawTables.open(spark, data_dir)
    return owners.concentration(_get_latest_reports(raw), raw["sector_ownership"], gas)


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the owners that are linked through jointly owned facilities."""
    return owners.owner_groups(RawTables.open(spark, data_dir)["sector_ownership"])
