"""Load wide-format exports of national CO2 totals: a title line, one column per country and one line per year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.cells import parse_cell, split_cells
from airledger.functions.values import all_not_null
from airledger.sources.landing import TOTALS_FOLDER, LandingZone
from airledger.sources.warehouse import Warehouse

TABLE = "national_totals"

_HEADER_LINE = 2


def unpivot_totals(lines: DataFrame) -> DataFrame:
    """Unpivot numeric cells into rows by year and country, skipping footnotes and blank cells.

    Each line is joined to its own file's header, so files may list any countries in any order.
    """
    headers = lines.filter(F.col("line_no") == _HEADER_LINE).select(
        "path", split_cells(F.col("line")).alias("names")
    )
    data_rows = (
        lines.filter(F.col("line_no") > _HEADER_LINE)
        .join(headers, "path")
        .select("names", split_cells(F.col("line")).alias("cells"))
        .withColumn("year", parse_cell(F.get("cells", 0), "double").try_cast("int"))
    )
    # A filter on year would be pushed down and split each line again, so lines without a year explode to no rows.
    country_cells = F.when(F.isnotnull("year"), F.arrays_zip("names", "cells"))
    return (
        data_rows.select("year", F.posexplode(country_cells))
        .filter((F.col("pos") > 0) & (F.col("col.names") != ""))
        .select(
            "year",
            F.col("col.names").alias("country"),
            parse_cell(F.col("col.cells"), "double").alias("emissions_mtco2"),
        )
        .filter(all_not_null("emissions_mtco2"))
    )


def load_national_totals(zone: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw national totals table with the data from all totals files."""
    return zone.attempt(
        lambda: warehouse.replace(TABLE, unpivot_totals(zone.records(TOTALS_FOLDER)))
    )
