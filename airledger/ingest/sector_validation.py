"""Validate sector files and infer their column types.

Both steps use per-file profiles, which are computed in a single pass over the records.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import cells
from airledger.functions.values import map_lookup
from airledger.ingest.sector_records import (
    MAX_LOGGED_FILES,
    SectorFiles,
    column_indexes,
    source_file,
)
from airledger.operators.frames import conform_to_schema, union_by_name
from airledger.operators.joins import size_aware_join
from airledger.sources.schemas import SCHEMAS
from airledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

LOADED = "loaded"


@dataclass(frozen=True)
class ValidationResult:
    """Sector files and the validation status of each.

    Attributes:
        files: All parsed files, both valid and invalid.
        profiles: The file headers, with ``status``, ``records``, ``bad_records`` and ``contents``, which
            maps a known column's name to its non-null count and a bitmask of its observed value types.
    """

    files: SectorFiles
    profiles: DataFrame

    @classmethod
    def of(
        cls, files: SectorFiles, profiled: Sequence[str] | None = None
    ) -> ValidationResult:
        """Validate the files. ``profiled`` defaults to the known columns that need type inference."""
        if profiled is None:
            fixed_type_columns = {
                *files.layout.declared_types,
                *files.layout.text_columns,
            }
            profiled = [name for name in files.names if name not in fixed_type_columns]
        bad_header = F.col("bad_header")
        bad_records = F.zeroifnull("bad_records")
        profiles = files.headers.join(
            _count_by_file(files, profiled), "path", "left"
        ).withColumns(
            {
                "status": F.when(bad_header, "bad_header")
                .when(bad_records > 0, "bad_records")
                .otherwise(LOADED),
                "records": F.zeroifnull("records"),
                "bad_records": F.when(~bad_header, bad_records),
            }
        )
        return cls(files, checkpoint(profiles))

    def report(self) -> DataFrame:
        """Return each file's target table, ``status``, ``records`` and ``bad_records``, and log rejected files."""
        statuses = self.profiles.select(
            "path", "target_table", "status", "records", "bad_records"
        )
        statuses = union_by_name([statuses, *self.files.unread])
        for rejected in (
            statuses.filter(F.col("status") != LOADED)
            .orderBy("path")
            .take(MAX_LOGGED_FILES)
        ):
            log.warning("%s is left out as %s", rejected.path, rejected.status)
        return statuses

    def good_records(self) -> DataFrame:
        """Return the records from files that passed validation."""
        rejected_files = self.profiles.filter(F.col("status") != LOADED).select("path")
        return size_aware_join(
            self.files.records, rejected_files, ["path"], "left_anti"
        )

    def raw_rows(self, kind: str) -> DataFrame:
        """Conform records from valid files to the raw table schema for ``kind``. All must be of that kind."""
        schema = SCHEMAS[f"sector_{kind}"]
        columns = [
            self.files.stored_column(name)
            for name in schema
            if name not in ("sector", "_source_file")
        ]
        return conform_to_schema(
            self.good_records().select("sector", source_file(), *columns), schema
        )

    def column_types(self, table_col: str = "target_table") -> DataFrame:
        """Return each table's column types: the declared type, or else the narrowest that fits all valid files."""
        name = F.col("column_name")
        valid_files = self.profiles.filter(F.col("status") == LOADED)
        declared_type = self.files.layout.declared_type(F.col("kind"), name).alias(
            "declared_type"
        )
        columns = valid_files.withColumn("column_name", F.explode("columns"))
        columns = columns.select(
            table_col,
            "path",
            name,
            declared_type,
            F.try_element_at("contents", name).alias("content"),
        )
        extra_columns = valid_files.select(
            table_col, "path", F.posexplode("other_columns").alias("pos", "column_name")
        )
        extra_columns = extra_columns.join(
            _profile_extra_columns(self.files), ["path", "pos"]
        ).select(table_col, name, "content")
        return (
            union_by_name([columns, extra_columns])
            .groupBy(table_col, name)
            .agg(
                F.coalesce(
                    F.max("declared_type"),
                    cells.infer_common_type(F.bit_or("content.sorts")),
                ).alias("data_type"),
                F.max("declared_type").isNotNull().alias("declared"),
                F.count("path").alias("file_count"),
                F.zeroifnull(F.sum("content.filled")).alias("filled_cells"),
            )
        )

    def typed_tables(
        self,
        table_col: str = "target_table",
        lineage: Mapping[str, Column] | None = None,
    ) -> dict[str, DataFrame]:
        """Return one typed DataFrame per table, with ``_source_file`` and any ``lineage`` columns added.

        Each table contains only the records and columns of its own valid files.
        """
        lineage, layout = {
            "_source_file": source_file(),
            **(lineage or {}),
        }, self.files.layout
        stored_column = cache(self.files.stored_column)
        columns_by_table = defaultdict(list)
        extra_columns = defaultdict(list)
        for table, name, data_type in sorted(
            self.column_types(table_col)
            .select(table_col, "column_name", "data_type")
            .collect()
        ):
            columns, cell_type = columns_by_table[table], (
                "string" if name in layout.text_columns else data_type
            )
            if name in lineage:
                continue
            if name in self.files.names:
                columns.append(stored_column(name, cell_type))
            else:
                cell = F.get(
                    "other_cells", F.get("other_places", len(extra_columns[table]))
                )
                columns.append(cells.cast_cell(cell, cell_type).alias(name))
                extra_columns[table].append(name)
        extra_names = (
            map_lookup(F.col(table_col), extra_columns)
            if extra_columns
            else F.col("other_columns")
        )
        valid_files = self.profiles.filter(F.col("status") == LOADED)
        extra_indexes = valid_files.select(
            "path", column_indexes("other_columns", extra_names).alias("other_places")
        )
        records = size_aware_join(
            self.files.records.drop("other_places"), extra_indexes, ["path"], "inner"
        )
        lineage_columns = [value.alias(name) for name, value in lineage.items()]
        return {
            table: records.filter(F.col(table_col) == table).select(
                *columns, *lineage_columns
            )
            for table, columns in columns_by_table.items()
        }


def _profile_extra_columns(files: SectorFiles) -> DataFrame:
    """Compute the non-null count and type bitmask of each extra column in each file."""
    stats = F.struct(
        F.count("col").alias("filled"),
        F.bit_or(cells.sort_of(F.col("col"))).alias("sorts"),
    )
    exploded_cells = files.records.select("path", F.posexplode("other_cells"))
    return exploded_cells.groupBy("path", "pos").agg(stats.alias("content"))


def _count_by_file(files: SectorFiles, profiled: Sequence[str]) -> DataFrame:
    """Compute record counts and column stats per file. Only columns without a declared type need a type bitmask."""
    untyped_columns = [
        name for name in profiled if name not in files.layout.declared_types
    ]
    type_flags = F.transform(
        F.array(*map(files.value, untyped_columns)).cast("array<string>"), cells.sort_of
    )

    def profile_column(name: str) -> Column:
        type_mask = (
            F.bit_or(F.col("sorts")[untyped_columns.index(name)])
            if name in untyped_columns
            else F.lit(0)
        )
        return F.struct(F.count(files.value(name)), type_mask)

    column_stats = F.map_from_arrays(
        F.lit(list(profiled)), F.array(*map(profile_column, profiled))
    )
    return (
        files.records.withColumn("sorts", type_flags)
        .groupBy("path")
        .agg(
            F.count("*").alias("records"),
            F.count("fault").alias("bad_records"),
            column_stats.cast("map<string, struct<filled: bigint, sorts: int>>").alias(
                "contents"
            ),
        )
    )
