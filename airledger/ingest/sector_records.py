"""Parse sector CSV files using each file's own header, and validate each record.

Files differ in the spelling, order and number of their columns, so each record is joined to its
file's column indexes. This lets a single scan handle any mix of layouts, and lets a large file be
split across tasks. Only the layout's known columns become DataFrame columns; extra columns stay
in an array, so the cost of processing a record does not depend on the headers of other files.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import cells
from airledger.functions.values import string_array
from airledger.ingest.layout import DEFAULT_LAYOUT, SectorLayout
from airledger.operators.frames import create_string_df
from airledger.operators.joins import size_aware_join
from airledger.sources.landing import SECTORS_FOLDER, LandingZone
from airledger.sources.recovery import UNREADABLE
from airledger.sources.schemas import SECTORS
from airledger.sources.scratch import checkpoint, stage

log = logging.getLogger(__name__)

# Maximum number of files to log warnings for. The manifest and the load report list all of them.
MAX_LOGGED_FILES = 20


def source_file() -> Column:
    """Return the ``_source_file`` lineage column: the base name of the record's file."""
    return F.substring_index("path", "/", -1).alias("_source_file")


def warn_unmatched_files(routed_files: DataFrame) -> None:
    """Log warnings for routed files that have no target table."""
    for (path,) in (
        routed_files.filter(F.isnull("kind"))
        .select("path")
        .orderBy("path")
        .take(MAX_LOGGED_FILES)
    ):
        log.warning(
            "Skipped %s, which is not named like a sector file of this release", path
        )


def column_indexes(header_col: str, names: Column | str) -> Column:
    """Return the zero-based index of each name in the ``header_col`` array, or -1 if it is not found."""
    return F.transform(
        names, lambda name: F.array_position(header_col, name).cast("int") - 1
    )


@dataclass(frozen=True)
class SectorFiles:
    """Parsed sector files.

    Attributes:
        layout: The configuration used to read the files.
        names: The layout's known columns that are present in the files.
        headers: One row per file: ``path``, ``sector``, ``kind``, ``target_table``, the normalized
            ``columns``, the extra ones in ``other_columns``, and a ``bad_header`` flag for duplicate names.
        records: One row per data record: the header fields plus ``line_no``, ``raw_cells`` and
            ``fault``, which is ``bad_header``, ``too_long``, ``extra_fields``, ``bad_type`` or null.
            Access known columns with :meth:`cell` and :meth:`value`; extra columns are in ``other_cells``.
        unread: One DataFrame per skip reason, with each skipped file's ``path``, ``target_table`` and ``status``.
    """

    layout: SectorLayout
    names: list[str]
    headers: DataFrame
    records: DataFrame
    unread: list[DataFrame]

    @classmethod
    def read(
        cls, zone: LandingZone, layout: SectorLayout = DEFAULT_LAYOUT
    ) -> SectorFiles:
        """Discover the sector files in a landing zone, then parse and validate their records."""
        lines = zone.records(SECTORS_FOLDER, layout.max_file_bytes)
        known_columns = string_array(layout.known_columns())
        routed_headers = _read_headers(lines, layout, known_columns)
        names = _discover_columns(
            routed_headers, known_columns, warn=not zone.is_partial
        )
        # Filtering any earlier would make the optimizer re-evaluate the path routing for every joined record.
        headers = routed_headers.filter(F.col("kind").isin(*layout.kinds))

        def extract_cells(indexes_col: str) -> Column:
            return F.transform(
                indexes_col,
                lambda index: cells.null_if_missing(F.get("raw_cells", index)),
            )

        indexed_headers = headers.withColumns(
            {
                "places": column_indexes("columns", string_array(names)),
                "other_places": column_indexes("columns", "other_columns"),
            }
        )
        records = (
            size_aware_join(
                lines.filter(F.col("line_no") > 1), indexed_headers, ["path"], "inner"
            )
            .withColumn("raw_cells", cells.split_cells(F.col("line")))
            .withColumns(
                {
                    "cells": extract_cells("places"),
                    "other_cells": extract_cells("other_places"),
                }
            )
        )
        return cls(
            layout, names, headers, records, _get_unread_files(zone, layout)
        )._judged()

    def cell(self, name: str) -> Column:
        """Return a known column's string value, or null if the value is missing or the file lacks the column."""
        return F.get("cells", self.names.index(name) if name in self.names else -1)

    def value(self, name: str) -> Column:
        """Return :meth:`cell` parsed as the column's declared type, if any. Unparseable values become null."""
        if name in self.names:
            return F.col(self._value_column(name))
        return F.lit(None).cast(
            cells.SPARK_TYPES[self.layout.declared_types.get(name, "string")]
        )

    def stored_column(self, name: str, cell_type: str = "string") -> Column:
        """Return the output column in its declared type, falling back to ``cell_type``."""
        value = self.value(name)
        return (
            value
            if name in self.layout.declared_types
            else cells.cast_cell(value, cell_type)
        ).alias(name)

    @contextmanager
    def staged(
        self, partition_col: str = "target_table", keep: Collection[str] = ()
    ) -> Iterator[SectorFiles]:
        """Stage the parsed records by ``partition_col``, without their raw text, for the duration of the context.

        Validation, type inference and writing then see the same snapshot even if the source files change, and
        each reads only the columns and partitions it needs.
        """
        columns = [
            "path",
            "fault",
            "other_cells",
            *keep,
            *map(self._value_column, self.names),
            partition_col,
        ]
        with stage(self.records.select(*columns), partition_col) as records:
            yield replace(self, records=records)

    def _value_column(self, name: str) -> str:
        return f"value_{self.names.index(name)}"

    def _judged(self) -> SectorFiles:
        values, has_type_error = {}, F.lit(False)
        for name in self.names:
            value = cell = self.cell(name)
            if cell_type := self.layout.declared_types.get(name):
                value = cells.parse_cell(cell, cell_type)
                has_type_error |= cell.isNotNull() & self.value(name).isNull()
            values[self._value_column(name)] = value
        error_code = (
            F.when(F.col("bad_header"), "bad_header")
            .when(F.isnull("line"), "too_long")
            .when(F.size("raw_cells") > F.size("columns"), "extra_fields")
            .when(has_type_error, "bad_type")
        )
        return replace(
            self,
            records=self.records.withColumns(values).withColumn("fault", error_code),
        )


def _read_headers(
    lines: DataFrame, layout: SectorLayout, known_columns: Column
) -> DataFrame:
    return checkpoint(
        layout.route(lines.filter(F.col("line_no") == 1))
        .withColumn(
            "columns", F.transform(cells.split_cells(F.col("line")), cells.clean_header)
        )
        .withColumn("other_columns", F.array_except("columns", known_columns))
        .withColumn(
            "bad_header",
            F.isnull("line")
            | (F.size(F.array_distinct("columns")) < F.size("columns")),
        )
        .drop("line_no", "line")
        .hint("rebalance")
    )


def _discover_columns(
    routed_headers: DataFrame, known_columns: Column, warn: bool
) -> list[str]:
    """Return the known columns found in the headers. Log unmatched files and, if ``warn``, sectors with no files."""
    column_name = F.explode_outer(F.array_intersect("columns", known_columns)).alias(
        "name"
    )
    names, sectors, has_unmatched_files = (
        routed_headers.select("sector", "kind", column_name)
        .agg(
            F.collect_set("name"), F.collect_set("sector"), F.bool_or(F.isnull("kind"))
        )
        .first()
    )
    if has_unmatched_files:
        warn_unmatched_files(routed_headers)
    if warn and (
        missing_sectors := [sector for sector in SECTORS if sector not in sectors]
    ):
        log.warning("No files for the sectors %s", ", ".join(missing_sectors))
    return sorted(names)


def _get_unread_files(zone: LandingZone, layout: SectorLayout) -> list[DataFrame]:
    files_by_status = (
        {UNREADABLE: create_string_df(zone.spark, "path", zone.unreadable)}
        if zone.unreadable
        else {}
    )
    if layout.max_file_bytes is not None:
        readable = zone.files(SECTORS_FOLDER).filter(
            ~F.col("path").isin(zone.unreadable)
        )
        files_by_status["too_large"] = readable.filter(
            F.col("size_bytes") > layout.max_file_bytes
        )
    return [
        layout.wanted(paths).select(
            "path", "target_table", F.lit(status).alias("status")
        )
        for status, paths in files_by_status.items()
    ]
