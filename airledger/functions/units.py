"""Mass unit conversions and global warming potentials."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.values import normalize_label, map_lookup

TONNES_PER_MEGATONNE = 1_000_000.0

# Conversion factors from inventory reporting units to tonnes.
TONNES_PER_UNIT = {"t": 1.0, "tonnes": 1.0, "kt": 1_000.0, "mt": TONNES_PER_MEGATONNE}

# 100-year global warming potentials from the IPCC's Fifth Assessment Report.
WARMING_POTENTIALS = {"co2": 1.0, "ch4": 28.0, "n2o": 265.0}


def to_tonnes(
    quantity: Column,
    unit: Column,
    conversion_factors: Mapping[str, float] = TONNES_PER_UNIT,
) -> Column:
    """Convert a quantity to tonnes. A null unit is treated as tonnes; an unknown unit returns null."""
    return quantity * F.when(unit.isNull(), 1.0).otherwise(
        map_lookup(normalize_label(unit), conversion_factors)
    )


def share_pct(tonnes: Column, total_megatonnes: Column) -> Column:
    """Return ``tonnes`` as a percentage of a total in megatonnes, or null if the total is 0."""
    return F.try_divide(100 * tonnes, total_megatonnes * TONNES_PER_MEGATONNE)
