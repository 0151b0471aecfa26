"""Staging models: the raw tables under common names, with incomplete rows left out.

Nothing here is deduplicated, converted or summed over periods. Three figures are not what their
names suggest, and stay so because reports depend on them:

* ``sources_emission_tonnes`` of power and transportation counts a facility once per ownership row;
* ``sources_emission_tonnes`` of waste is a sum of capacity;
* ``operator_count`` of transportation counts facility names.

:func:`with_facility_tonnes` adds the sum that counts each tonne once, under a name of its own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.periods import emission_year
from airledger.functions.values import all_not_null
from airledger.operators.frames import union_by_name
from airledger.operators.joins import skew_aware_join
from airledger.sources.tables import RawTables

# What ties facility rows to an inventory figure.
_INVENTORY_KEY = ["iso3_country", "subsector", "gas", "emission_year"]

# What ties facility rows to a plant's owners.
_PLANT_JOIN_KEY = ["source_id", "is_plant"]

# With more ownership rows than this, a plant's owners may have to be split between tasks.
_OWNER_SKEW_THRESHOLD = 1_000
_NUM_PLACEHOLDER_OWNERS = 10_000

_INDICATOR_RENAMES = {
    "country": "country_name",
    "iso2_code": "iso2",
    "iso3_code": "iso3",
    "region": "region_name",
    "year": "observation_year",
}

# Sector models without facility sums use shorter names for the country and its tonnes.
SHORT_COLUMN_NAMES = {
    "iso3_country": "iso3",
    "country_emission_tonnes": "emission_tonnes",
}


def national_totals(raw: RawTables) -> DataFrame:
    """National CO2 totals that have a year, a country and a value."""
    return (
        raw["national_totals"]
        .filter(all_not_null("year", "country", "emissions_mtco2"))
        .withColumnsRenamed({"year": "emission_year", "country": "country_name"})
    )


def indicator_emissions(raw: RawTables) -> DataFrame:
    """Emission indicators of countries with a code. The ``_kt`` columns hold megatonnes of CO2-equivalent."""
    return _clean_indicators(raw["indicator_emissions"])


def indicator_context(raw: RawTables) -> DataFrame:
    """GDP, population, energy use and renewables of countries with a code."""
    return _clean_indicators(raw["indicator_context"]).drop("iso2")


def get_sector_inventory(raw: RawTables, sector: str) -> DataFrame:
    """A sector's inventory rows that have a country and a quantity, whatever their gas and unit."""
    tonnes = F.col("emissions_quantity").alias("country_emission_tonnes")
    rows = raw.sector("country", sector).filter(
        all_not_null("iso3_country", "emissions_quantity")
    )
    return rows.select(
        "iso3_country", "sector", "subsector", emission_year(), "gas", tonnes
    )


def buildings(raw: RawTables) -> DataFrame:
    """The buildings inventory."""
    return get_sector_inventory(raw, "buildings").withColumnsRenamed(SHORT_COLUMN_NAMES)


def agriculture(raw: RawTables) -> DataFrame:
    """The agriculture inventory, with the farms and owners of its country and subsector in any year."""
    return skew_aware_join(
        get_sector_inventory(raw, "agriculture"),
        summarize_farms(raw),
        _INVENTORY_KEY[:2],
    ).withColumnsRenamed(SHORT_COLUMN_NAMES)


def power(raw: RawTables) -> DataFrame:
    """The power inventory, with the plants and owners behind each figure."""
    return skew_aware_join(
        get_sector_inventory(raw, "power"), summarize_power(raw), _INVENTORY_KEY
    )


def transportation(raw: RawTables) -> DataFrame:
    """The transport inventory, with the facilities behind each figure."""
    return skew_aware_join(
        get_sector_inventory(raw, "transportation"),
        summarize_transportation(raw),
        _INVENTORY_KEY,
    )


def waste(raw: RawTables) -> DataFrame:
    """The waste inventory, with the facilities behind each figure and their capacity."""
    return skew_aware_join(
        get_sector_inventory(raw, "waste"), summarize_waste(raw), _INVENTORY_KEY
    )


SECTOR_MODELS = {
    "agriculture": agriculture,
    "power": power,
    "transportation": transportation,
    "waste": waste,
    "buildings": buildings,
}

MODELS = {
    "stg_national_totals": national_totals,
    "stg_indicator_emissions": indicator_emissions,
    "stg_indicator_context": indicator_context,
    **{f"stg_{sector}": model for sector, model in SECTOR_MODELS.items()},
}


def build_all_models(raw: RawTables) -> dict[str, DataFrame]:
    """Every staging model by its name."""
    return {name: model(raw) for name, model in MODELS.items()}


def with_facility_tonnes(model: DataFrame, raw: RawTables, sector: str) -> DataFrame:
    """Add ``facility_emission_tonnes`` to a sector's model: the plain sum of its facilities' emissions."""
    tonnes = F.sum("emissions_quantity").alias("facility_emission_tonnes")
    return skew_aware_join(
        model,
        _get_facility_rows(raw, sector).groupBy(*_INVENTORY_KEY).agg(tonnes),
        _INVENTORY_KEY,
    )


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Make the rows available to SQL in this session under a name, and return that view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def summarize_farms(raw: RawTables) -> DataFrame:
    """Farms, owners and the mean stake by country and subsector. Farms are told apart by name."""
    return (
        raw.sector("ownership", "agriculture")
        .groupBy("iso3_country", F.col("source_subsector").alias("subsector"))
        .agg(
            F.count_distinct("source_name").alias("facility_count"),
            F.count_distinct("parent_name").alias("owner_count"),
            F.avg("overall_share_percent").alias("avg_ownership_share"),
        )
    )


def summarize_power(raw: RawTables) -> DataFrame:
    """Plants, owners, types of owner and tonnes by inventory figure."""
    pairs = with_plant_owners(
        _sum_facility_tonnes(raw, "power"), raw, "parent_name", "parent_entity_type"
    )
    return pairs.groupBy(*_INVENTORY_KEY).agg(
        F.count_if(F.col("first_owner") & all_not_null("source_id")).alias(
            "facility_count"
        ),
        F.count_distinct("parent_name").alias("owner_count"),
        F.count_distinct("parent_entity_type").alias("entity_types"),
        _sum_tonnes_over_ownership_rows(),
    )


def summarize_transportation(raw: RawTables) -> DataFrame:
    """Facilities, facility names and tonnes by inventory figure."""
    facilities = _sum_facility_tonnes(raw, "transportation", "source_name")
    return (
        skew_aware_join(
            facilities, _count_ownership_rows(raw, "transportation"), ["source_id"]
        )
        .groupBy(*_INVENTORY_KEY)
        .agg(
            F.count_distinct("source_id").alias("facility_count"),
            F.count_distinct("source_name").alias("operator_count"),
            _sum_tonnes_over_ownership_rows(),
        )
    )


def summarize_waste(raw: RawTables) -> DataFrame:
    """Facilities and their summed capacity by inventory figure."""
    return (
        _get_facility_rows(raw, "waste")
        .groupBy(*_INVENTORY_KEY)
        .agg(
            F.count_distinct("source_id").alias("facility_count"),
            F.sum("capacity").alias("sources_emission_tonnes"),
        )
    )


def with_plant_owners(
    plants: DataFrame, raw: RawTables, *columns: str, is_plant: Column | bool = True
) -> DataFrame:
    """Each row of a power plant once per distinct value of its owners' columns, or once with nulls.

    A row for which ``is_plant`` is false gets no owners, even if a plant has its id.
    ``first_owner`` is true in exactly one copy of each row, so plants can be counted without a further distinct.
    The call itself counts the ownership rows: unless some plant has very many, one shuffle of the plants will do.
    """
    owners = _count_ownership_rows(raw, "power", *columns)
    sizes = _count_ownership_rows(raw, "power")
    plants = plants.withColumn("is_plant", F.lit(is_plant))
    if sizes.filter(F.col("ownership_rows") > _OWNER_SKEW_THRESHOLD).isEmpty():
        first = (
            F.row_number().over(Window.partitionBy("source_id").orderBy(*columns)) == 1
        )
        pairs = skew_aware_join(
            plants,
            owners.withColumns({"is_plant": F.lit(True), "first_owner": first}),
            _PLANT_JOIN_KEY,
        )
    else:
        owner = F.struct(*columns)
        firsts = owners.groupBy("source_id").agg(F.min(owner).alias("first_owner"))
        owners = skew_aware_join(owners, firsts, ["source_id"]).withColumn(
            "first_owner", owner == F.col("first_owner")
        )
        pairs = _join_skewed_owners(
            plants,
            owners,
            sizes.selectExpr("source_id", "true AS is_plant", "true AS owned"),
        )
    return pairs.fillna({"first_owner": True}).drop("is_plant")


def _join_skewed_owners(
    plants: DataFrame, owners: DataFrame, owned: DataFrame
) -> DataFrame:
    """A left join, written as an inner one, since only that can split a plant with very many owners between tasks.

    The rows without any are joined to blank owners, of which there are enough to spread them out.
    """
    blank = F.pmod(F.xxhash64(*plants.columns), F.lit(_NUM_PLACEHOLDER_OWNERS))
    keys = {
        "owned": F.isnotnull("owned"),
        "owners_of": F.when(F.col("owned"), F.col("source_id")).otherwise(blank),
    }
    owners = owners.withColumnRenamed("source_id", "owners_of").withColumn(
        "owned", F.lit(True)
    )
    blanks = plants.sparkSession.range(
        _NUM_PLACEHOLDER_OWNERS, numPartitions=1
    ).selectExpr("id AS owners_of", "false AS owned")
    return (
        skew_aware_join(plants, owned, _PLANT_JOIN_KEY)
        .withColumns(keys)
        .join(union_by_name([owners, blanks]), list(keys))
        .drop(*keys)
    )


def _clean_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.filter(
        all_not_null("country", "year", "iso3_code")
    ).withColumnsRenamed(_INDICATOR_RENAMES)


def _get_facility_rows(raw: RawTables, sector: str) -> DataFrame:
    rows = raw.sector("sources", sector).filter(
        all_not_null("iso3_country", "subsector", "gas", "start_time")
    )
    return rows.select("*", emission_year())


def _sum_facility_tonnes(raw: RawTables, sector: str, *columns: str) -> DataFrame:
    """Summing a facility's periods first keeps a join with its owners from multiplying them."""
    facilities = _get_facility_rows(raw, sector).groupBy(
        *_INVENTORY_KEY, "source_id", *columns
    )
    return facilities.agg(F.sum("emissions_quantity").alias("tonnes"))


def _count_ownership_rows(raw: RawTables, sector: str, *columns: str) -> DataFrame:
    owners = (
        raw.sector("ownership", sector)
        .filter(all_not_null("source_id"))
        .groupBy("source_id", *columns)
    )
    return owners.agg(F.count("*").alias("ownership_rows"))


def _sum_tonnes_over_ownership_rows() -> Column:
    return F.sum(F.col("tonnes") * F.coalesce("ownership_rows", F.lit(1))).alias(
        "sources_emission_tonnes"
    )
