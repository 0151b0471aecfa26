"""Batch and streaming access to the input tables by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.frames import conform_to_schema, create_empty_df, union_by_name
from airledger.sources.folders import escape_glob
from airledger.sources.schemas import (
    KINDS,
    SCHEMAS,
    SECTORS,
    get_schema_ddl,
    get_sector_table_name,
)
from airledger.sources.warehouse import Warehouse

SECTOR_LOAD_REPORT_TABLE = "sector_load_report"

# By default, streams skip files over a week older than the newest one seen, which can drop backfills and copies.
UNLIMITED_FILE_AGE = "36500d"


class RawTables:
    """Exposes each input table as ``raw[name]``, conformed to its declared schema and with NaN replaced by null.

    ``read_table`` loads a table by name, so ``RawTables(spark.table)`` reads from the Spark catalog.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> RawTables:
        """Open the tables in a directory, using ``<name>.parquet`` if present and the warehouse table otherwise."""
        warehouse = Warehouse(spark, location)

        def read_table(name: str) -> DataFrame:
            if warehouse.folder.has(f"{name}.parquet"):
                return spark.read.schema(get_schema_ddl(name)).parquet(
                    escape_glob(warehouse.folder / f"{name}.parquet")
                )
            return _read_warehouse_table(warehouse, name)

        return cls(read_table)

    @classmethod
    def loaded(cls, warehouse: Warehouse) -> RawTables:
        """Open the tables that the loaders have published to a warehouse."""
        return cls(lambda name: _read_warehouse_table(warehouse, name))

    def replacing(self, **overrides: DataFrame) -> RawTables:
        """Return a copy with the given tables overridden."""
        return RawTables(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._read(name), SCHEMAS[name])
        return self._tables[name]

    def sector(self, kind: str, *sectors: str) -> DataFrame:
        """Return ``sector_<kind>`` filtered to the given sectors."""
        return self[f"sector_{kind}"].filter(F.col("sector").isin(*sectors))


def _read_warehouse_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an input table, unioning per-sector tables for sector data. Sectors with no files have no table."""
    kind = name.removeprefix("sector_")
    if kind not in KINDS or not warehouse.has(SECTOR_LOAD_REPORT_TABLE):
        return warehouse.read(name)
    sector_dfs = [
        conform_to_schema(
            warehouse.read(table).withColumn("sector", F.lit(sector)), SCHEMAS[name]
        )
        for sector in SECTORS
        if warehouse.has(table := get_sector_table_name(sector, kind))
    ]
    return (
        union_by_name(sector_dfs)
        if sector_dfs
        else create_empty_df(warehouse.spark, SCHEMAS[name])
    )


def stream_table(
    spark: SparkSession, location: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(get_schema_ddl(name)).options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # Use a glob so the path can also be a single file, which the streaming source otherwise rejects.
    return conform_to_schema(
        reader.parquet(f"{escape_glob(str(location))}/{{{name}.parquet}}"),
        SCHEMAS[name],
    )
