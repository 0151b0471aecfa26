"""Flatten decoded weather files into grid cells.

Each grid row holds one time step of one file: two coordinate axes and variables indexed ``[latitude][longitude]``.
Each file covers the bounding box of one country, and its name is prefixed with the country code.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.periods import in_years
from airledger.functions.values import all_not_null
from airledger.operators.dealing import repartition_by_weight
from airledger.operators.frames import split_by_condition
from airledger.operators.joins import size_aware_join
from airledger.operators.keyed import read_affected_partitions
from airledger.sources.folders import Folder, escape_glob
from airledger.sources.recovery import (
    T,
    retry_without_unreadable,
    find_unreadable_paths,
)
from airledger.sources.schemas import SCHEMAS, get_schema_ddl
from airledger.sources.scratch import checkpoint
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

TABLE = "weather"
GRIDS = "weather_grids"

# Maps weather file variables to column names. Units are kelvin and metres per day, respectively.
VARIABLES = {"t2m": "temperature_2m", "tp": "total_precipitation"}

AXES = ("latitude", "longitude")

# A grid covers one time step of a country's bounding box; a cell is a single point in that grid.
_TIME_STEP_KEY = ("country", "time")
CELL_KEY = (*_TIME_STEP_KEY, *AXES)


@dataclass(frozen=True)
class GridRequest:
    """Grid filter by variable, year, month and bounding box. Bounds are inclusive."""

    variables: Sequence[str] = tuple(VARIABLES)
    years: Sequence[int] = (2020, 2021, 2022, 2023)
    months: Sequence[int] = tuple(range(1, 13))
    north: float = 61
    west: float = -8
    south: float = 50
    east: float = 2

    def has_latitude(self, latitude: Column) -> Column:
        """Check whether a latitude is within the bounding box."""
        return latitude.between(self.south, self.north)

    def has_longitude(self, longitude: Column) -> Column:
        """Check whether a longitude is within the bounding box, which wraps around if west is greater than east."""
        if self.west <= self.east:
            return longitude.between(self.west, self.east)
        return (longitude >= self.west) | (longitude <= self.east)


class WeatherFiles:
    """The decoded weather files in a folder's ``weather_grids.parquet``. Those in ``unreadable`` give no rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._pattern = escape_glob(self._folder / f"{GRIDS}.parquet")
        self.unreadable: list[str] = []

    def exist(self) -> bool:
        """Check whether the folder contains a weather grids table."""
        return self._folder.has(f"{GRIDS}.parquet")

    def rows(self) -> DataFrame:
        """Return the grid rows, excluding files known to be unreadable."""
        return self._scan().filter(~F.col("path").isin(self.unreadable)).drop("path")

    def attempt(self, load: Callable[[], T]) -> T:
        """Run ``load``, retrying without any files that turn out to be unreadable."""
        return retry_without_unreadable(load, self._find_unreadable)

    def _scan(self, **options) -> DataFrame:
        if not self.exist():
            raise FileNotFoundError(f"No table {GRIDS} in {self._folder.location}")
        grids = self._spark.read.load(
            self._pattern, "parquet", get_schema_ddl(GRIDS), **options
        )
        return grids.withColumn("path", self._folder.path_of_row())

    def _find_unreadable(self) -> None:
        """Update ``unreadable``. A file is readable if its decoded row count matches the count in its footer."""
        grids = self._scan(ignoreCorruptFiles=True, ignoreMissingFiles=True)
        decoded = grids.filter(F.hash(*SCHEMAS[GRIDS]) % 1 == 0)
        readable_files = (
            grids.groupBy("path").count().intersect(decoded.groupBy("path").count())
        )
        files = self._spark.read.load(self._pattern, "binaryFile").select(
            self._folder.path_of_row().alias("path")
        )
        self.unreadable = find_unreadable_paths(files, readable_files)


def flatten_grids(
    grids: DataFrame,
    passthrough_cols: Sequence[Column | str],
    variables: Sequence[str] = tuple(VARIABLES),
) -> DataFrame:
    """Explode grids into one row per cell with both coordinates, keeping ``passthrough_cols``. Does not deduplicate.

    Missing variables, out-of-bounds cells and NaN values all become null.
    """

    def explode_axis(df: DataFrame, axis: str) -> DataFrame:
        df = df.select("*", F.posexplode(axis)).filter(
            F.isnotnull("col") & ~F.isnan("col")
        )
        elements = {
            axis: _normalize_negative_zero(F.col("col")),
            **{name: F.get(name, "pos") for name in variables},
        }
        return df.withColumns(elements).drop("pos", "col")

    cells = explode_axis(
        explode_axis(grids.select(*passthrough_cols, *AXES, *variables), "latitude"),
        "longitude",
    )
    return cells.withColumns(
        {VARIABLES[name]: F.nanvl(name, F.lit(None)) for name in variables}
    ).drop(*variables)


def country_cells(grids: DataFrame, by_year: bool = False) -> DataFrame:
    """Return one row per country, date and cell, with the maximum value of each variable, or null if it has none.

    Cells far outnumber grids, and duplicates only come from grids that share a country and date or
    repeat a coordinate. Only those cells are shuffled and deduplicated; the other grids are just flattened.

    The arrays are decoded once, into a shuffle that both branches reuse. With ``by_year``, grids are partitioned
    by year to limit the number of output files, and weighted by cell count because the write has to sort the cells.
    """
    grids = _with_time_step_key(grids)
    duplicate_keys = checkpoint(
        grids.groupBy(*_TIME_STEP_KEY).count().filter(F.col("count") > 1)
    )
    may_collide = (
        F.isnotnull("count")
        | _has_duplicate_coordinates("latitude")
        | _has_duplicate_coordinates("longitude")
    )
    flagged = size_aware_join(grids, duplicate_keys, _TIME_STEP_KEY).withColumns(
        {"may_collide": may_collide, "year": F.year("time")}
    )
    cell_count = F.array_size("latitude").cast("bigint") * F.array_size("longitude")
    repartitioned = (
        repartition_by_weight(flagged, ["file_name", "time"], "year", cell_count)
        if by_year
        else flagged.hint("rebalance")
    )
    colliding_grids, unique_grids = split_by_condition(
        repartitioned, F.col("may_collide")
    )
    merged = _max_values_by_key(
        flatten_grids(colliding_grids, _TIME_STEP_KEY), CELL_KEY
    )
    if by_year:
        merged = _rebalance_by_year(merged)
    return flatten_grids(unique_grids, _TIME_STEP_KEY).unionByName(merged)


def read_cells(spark: SparkSession, location: str, distinct: bool = True) -> DataFrame:
    """Read weather cells from a folder's warehouse table, falling back to its raw grids.

    Callers that tolerate duplicate cells can pass ``distinct=False`` to skip deduplication.
    """
    warehouse = Warehouse(spark, location)
    if warehouse.has(TABLE):
        return warehouse.read(TABLE).drop("id", "year")
    grids = RawTables.open(spark, location)["weather_grids"]
    return (
        country_cells(grids)
        if distinct
        else flatten_grids(_with_time_step_key(grids), _TIME_STEP_KEY)
    )


def subset_grids(grids: DataFrame, request: GridRequest) -> DataFrame:
    """Return the cells matching a request, per file and time step. Grids are filtered before flattening."""
    grids = grids.filter(
        in_years("time", min(request.years), max(request.years))
        & F.year("time").isin(*request.years)
        & F.month("time").isin(*request.months)
        & F.exists("latitude", request.has_latitude)
        & F.exists("longitude", request.has_longitude)
    )
    cells = flatten_grids(grids, ["file_name", "time"], request.variables)
    cells = cells.filter(
        request.has_latitude(F.col("latitude"))
        & request.has_longitude(F.col("longitude"))
    )
    return _max_values_by_key(cells, ["file_name", "time", *AXES])


def load_weather_grid(grids: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert grid cells into the weather table, rewriting only the affected year partitions.

    The load is idempotent and independent of file order. A cell's ``id`` concatenates its
    key columns, so it is unique and stable across runs.
    """
    cells = _to_storage_schema(country_cells(grids, by_year=True))
    if warehouse.has(TABLE):
        # Only existing cells with an incoming country and date can change. The rest of each year is copied unchanged.
        incoming_keys = checkpoint(
            _with_time_step_key(grids)
            .select(*_TIME_STEP_KEY, F.year("time").alias("year"))
            .distinct()
        )
        existing = read_affected_partitions(warehouse, TABLE, incoming_keys, "year")
        matched = size_aware_join(existing, incoming_keys, _TIME_STEP_KEY, "left_semi")
        merged = _max_values_by_key(
            cells.unionByName(matched).drop("id", "year"), CELL_KEY
        )
        cells = _to_storage_schema(_rebalance_by_year(merged)).unionByName(
            size_aware_join(existing, incoming_keys, _TIME_STEP_KEY, "left_anti")
        )
    return warehouse.replace_partitions(TABLE, cells, "year", clustered=True).drop(
        "year"
    )


def _with_time_step_key(grids: DataFrame) -> DataFrame:
    key_cols = {
        "country": F.substring_index("file_name", "_", 1),
        "time": F.to_date("time"),
    }
    return grids.filter(all_not_null("file_name", "time")).withColumns(key_cols)


def _rebalance_by_year(cells: DataFrame) -> DataFrame:
    return (
        cells.withColumn("year", F.year("time")).hint("rebalance", "year").drop("year")
    )


def _to_storage_schema(cells: DataFrame) -> DataFrame:
    return cells.select(
        F.concat_ws("_", *CELL_KEY).alias("id"), "*", F.year("time").alias("year")
    )


def _has_duplicate_coordinates(axis: str) -> Column:
    return F.size(
        F.array_distinct(F.transform(axis, _normalize_negative_zero))
    ) < F.size(axis)


def _normalize_negative_zero(degrees: Column) -> Column:
    """Convert -0.0 to 0.0 by adding zero, so each coordinate has a single representation."""
    return degrees + 0.0


def _max_values_by_key(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, taking the maximum of each variable so the result does not depend on load order."""
    return cells.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in cells.columns if name not in keys)
    )
