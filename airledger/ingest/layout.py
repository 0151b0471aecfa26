"""Expected names and schemas of sector files, and the rules for routing them to raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.values import map_lookup
from airledger.sources.landing import SECTORS_FOLDER
from airledger.sources.schemas import KINDS, SCHEMAS, SECTORS

# Size threshold for flagging a file in the manifest, and a typical value for ``max_file_bytes``.
LARGE_FILE_BYTES = 500 * 1024 * 1024

# Maps each file name suffix to its sector file kind.
SUFFIX_TO_KIND = {
    "country_emissions": "country",
    "emissions_sources": "sources",
    "emissions_sources_ownership": "ownership",
    "emissions_sources_confidence": "confidence",
}

# Columns with a declared type. A record is invalid if one of these cells cannot be parsed as that type.
DECLARED_TYPES = {
    "year": "int",
    "source_id": "bigint",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "created_date": "timestamp",
    "modified_date": "timestamp",
    "emissions_quantity": "double",
    "lat": "double",
    "lon": "double",
    "activity": "double",
    "emissions_factor": "double",
    "capacity_factor": "double",
    "emissions_mtco2": "double",
}

# Expected columns for each file kind.
_COUNTRY_COLUMNS = [
    "iso3_country",
    "sector",
    "subsector",
    "start_time",
    "end_time",
    "gas",
    "emissions_quantity",
    "modified_date",
]
EXPECTED_COLUMNS = {
    "country": _COUNTRY_COLUMNS,
    "sources": [
        *_COUNTRY_COLUMNS,
        "source_id",
        "source_name",
        "source_type",
        "lat",
        "lon",
        "activity",
        "capacity",
    ],
    "ownership": [
        "source_id",
        "source_name",
        "iso3_country",
        "source_subsector",
        "parent_name",
        "parent_entity_type",
        "overall_share_percent",
    ],
    "confidence": ["source_id", "start_time", "capacity", "modified_date"],
}

# Expected columns that have no declared type but should be numeric.
MEASURE_COLUMNS = ("capacity", "overall_share_percent")

# Expected name and code columns. Jobs that use them keep them as strings, even if all values look numeric ("007").
LABEL_COLUMNS = (
    "iso3_country",
    "sector",
    "subsector",
    "gas",
    "source_name",
    "source_type",
    "source_subsector",
    "parent_name",
    "parent_entity_type",
)


def is_rating(kind: Column, column: Column) -> Column:
    """Check for ``capacity`` in a confidence file, where it holds a rating such as "very high", not a number."""
    return (kind == "confidence") & (column == "capacity")


@dataclass(frozen=True)
class SectorLayout:
    """Configuration for selecting and parsing sector files.

    Attributes:
        version_tag: The release tag that file names may contain.
        kinds: The file kinds to load.
        declared_types: Column types that are enforced instead of inferred, by column name.
        max_file_bytes: If set, larger files are reported and skipped.
        text_columns: Columns to store as strings instead of inferring their type.
    """

    version_tag: str = "_v5_6_0"
    kinds: tuple[str, ...] = KINDS
    declared_types: Mapping[str, str] = field(default_factory=DECLARED_TYPES.copy)
    max_file_bytes: int | None = None
    text_columns: Sequence[str] = ()

    def known_columns(self) -> list[str]:
        """Return the columns that jobs reference by name. Files may also contain extra columns."""
        return sorted(
            {
                *self.declared_types,
                *(name for kind in self.kinds for name in SCHEMAS[f"sector_{kind}"]),
            }
        )

    def route(self, files: DataFrame) -> DataFrame:
        """Derive ``sector``, ``kind`` and ``target_table`` from ``path``; null where the path does not match."""
        pattern = rf"\A{SECTORS_FOLDER}({'|'.join(SECTORS)})/([^/]*)\.csv\z"
        file_stem = F.replace(
            F.regexp_extract("path", pattern, 2), F.lit(self.version_tag)
        )
        kind = map_lookup(
            F.regexp_extract(file_stem, rf"({'|'.join(SUFFIX_TO_KIND)})\z", 1),
            SUFFIX_TO_KIND,
        )
        routed = files.withColumns(
            {
                "sector": F.nullif(F.regexp_extract("path", pattern, 1), F.lit("")),
                "kind": kind,
            }
        )
        return routed.withColumn(
            "target_table", F.concat(F.lit("ct_"), "sector", F.lit("_"), "kind")
        )

    def wanted(self, files: DataFrame) -> DataFrame:
        """Route the files and keep only sector files of the configured kinds."""
        return self.route(files).filter(F.col("kind").isin(*self.kinds))

    def declared_type(self, kind: Column, column: Column) -> Column:
        """Return a column's declared type, or null if it has none."""
        return F.when(is_rating(kind, column), "string").otherwise(
            map_lookup(column, self.declared_types)
        )


DEFAULT_LAYOUT = SectorLayout()


def build_manifest(
    files: DataFrame, layout: SectorLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List each landed file with its size, target table and status (``ready``, ``unknown_name`` or ``ignored``)."""
    status = (
        F.when(F.isnull("sector"), "ignored")
        .when(F.isnull("kind"), "unknown_name")
        .otherwise("ready")
        .alias("status")
    )
    over_limit = (
        F.col("size_bytes") > (layout.max_file_bytes or LARGE_FILE_BYTES)
    ).alias("over_limit")
    return layout.route(files).select(
        "path", "sector", "kind", "target_table", "size_bytes", over_limit, status
    )
