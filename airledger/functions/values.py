"""Column expression helpers for null checks, static lookups and surrogate keys."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null, in a form that can be pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single JSON literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a small static mapping, returning null if it is not found."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label for comparison."""
    return F.lower(F.trim(text))


def surrogate_key(*columns: str) -> Column:
    """Hash the natural key into a deterministic 64-bit ID that is stable across runs.

    The hash skips nulls, so null flags are included to distinguish ``(a, null)`` from ``(null, a)``.
    """
    return F.xxhash64(*(part for name in columns for part in (F.isnull(name), name)))
