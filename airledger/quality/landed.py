"""Schema enforcement and schema drift detection for landed sector files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.cells import parse_cell
from airledger.functions.values import map_lookup
from airledger.ingest.layout import MEASURE_COLUMNS, EXPECTED_COLUMNS, is_rating
from airledger.ingest.sector_records import SectorFiles
from airledger.ingest.sector_validation import ValidationResult
from airledger.operators.frames import union_by_name
from airledger.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_records"


def enforce_schema(files: SectorFiles, warehouse: Warehouse) -> DataFrame:
    """Write valid records, quarantine invalid ones, and return written record counts by file and outcome.

    The loader rejects a whole file if any record is invalid, whereas this rejects individual records.
    Valid records are cast and written to ``valid_<kind>``; quarantined records keep their raw cells.
    """
    is_key_missing = F.when(
        F.col("kind") == "country", files.value("iso3_country").isNull()
    )
    is_key_missing = is_key_missing.otherwise(files.value("source_id").isNull())
    is_rejected = F.isnotnull("fault")
    records = files.records.withColumn(
        "fault", F.coalesce("fault", F.when(is_key_missing, "missing_key"))
    )
    records = records.withColumn(
        "delivered",
        F.when(is_rejected, F.struct("columns", F.col("raw_cells").alias("cells"))),
    )

    with replace(files, records=records).staged(
        "kind", keep=["line_no", "delivered"]
    ) as staged:
        validated = ValidationResult.of(
            replace(staged, records=staged.records.filter(~is_rejected))
        )
        typed_tables = validated.typed_tables(
            "kind", {"_path": F.col("path"), "_line_no": F.col("line_no")}
        )
        tables = {f"valid_{kind}": df for kind, df in typed_tables.items()}
        # Truncate tables for kinds no longer in the input, so records from earlier runs do not remain.
        stale_tables = {f"valid_{kind}" for kind in files.layout.kinds} - tables.keys()
        tables |= {
            name: warehouse.read(name).limit(0)
            for name in stale_tables
            if warehouse.has(name)
        }
        reason = F.col("fault").alias("reason")
        tables[QUARANTINE_TABLE] = staged.records.filter(is_rejected).select(
            "path", "line_no", reason, "delivered.*"
        )
        written_tables = warehouse.replace_all(tables)

    outcomes = [
        written_tables.pop(QUARANTINE_TABLE).selectExpr("path", "reason AS outcome")
    ]
    outcomes += [
        df.selectExpr("_path AS path", "'valid' AS outcome")
        for df in written_tables.values()
    ]
    return (
        union_by_name(outcomes)
        .groupBy("path", "outcome")
        .agg(F.count("*").alias("record_count"))
    )


def schema_drift(files: SectorFiles) -> DataFrame:
    """List each file's ``added``, ``missing`` and ``retyped`` columns relative to the expected schema for its kind.

    A column is retyped if any of its cells fails to parse as the expected type. Records with more cells
    than the header are skipped because their cells cannot be mapped to columns. For duplicate column
    names, only the first occurrence is checked.
    """
    kind, column = F.col("kind"), F.col("column_name")
    expected_columns = map_lookup(kind, EXPECTED_COLUMNS)
    differences = {
        "added": F.array_except("columns", expected_columns),
        "missing": F.array_except(expected_columns, "columns"),
    }
    header_drift = [
        files.headers.select(
            "path",
            F.explode(names).alias("column_name"),
            F.lit(drift_type).alias("drift"),
        )
        for drift_type, names in differences.items()
    ]

    parsed_values = {
        name: parse_cell(files.cell(name), "double") for name in MEASURE_COLUMNS
    }
    parsed_values |= {name: files.value(name) for name in files.layout.declared_types}
    type_mismatches = [
        F.when(files.cell(name).isNotNull() & value.isNull(), name)
        for name, value in parsed_values.items()
    ]
    has_no_extra_cells = F.size("raw_cells") <= F.size("columns")
    type_drift = (
        files.records.select(
            "path",
            "kind",
            F.explode(F.when(has_no_extra_cells, F.array(*type_mismatches))).alias(
                "column_name"
            ),
        )
        .filter(F.array_contains(expected_columns, column) & ~is_rating(kind, column))
        .groupBy("path", "column_name")
        .agg(F.lit("retyped").alias("drift"), F.count("*").alias("unfit_cells"))
    )
    return union_by_name([*header_drift, type_drift])
