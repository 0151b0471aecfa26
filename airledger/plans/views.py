"""Look up a data directory's tables and models by name, for data tests and Spark SQL."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from airledger.plans import facts, staging
from airledger.sources.schemas import SCHEMAS
from airledger.sources.tables import RawTables
from airledger.sources.warehouse import Warehouse

# Models that can be built on demand if they have not been materialized.
_MODELS = {**staging.MODELS, facts.COUNTRY_YEAR_TABLE: facts.country_year}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table, warehouse table or model, in that order of precedence.

    Raises ``FileNotFoundError`` if the table or one of its inputs is missing.
    """
    if name in SCHEMAS:
        return RawTables.open(spark, data_dir)[name]
    warehouse = Warehouse(spark, data_dir)
    if name in _MODELS and not warehouse.has(name):
        return _MODELS[name](RawTables.open(spark, data_dir))
    return warehouse.read(name)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for everything :func:`load_table` can load, and return the view names."""
    registered = []
    for name in dict.fromkeys(
        [*SCHEMAS, *_MODELS, *Warehouse(spark, data_dir).tables()]
    ):
        with suppress(FileNotFoundError):
            load_table(spark, data_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered
