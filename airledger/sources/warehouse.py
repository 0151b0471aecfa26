"""Named Parquet tables with atomic, manifest-based commits.

Spark's overwrite mode deletes a table before writing, and its append mode exposes files one at a time,
so a job that fails partway leaves the table inconsistent. Here every write goes to a new directory
and is then published by a small versioned manifest listing the directories that make up the table::

    <table>/write-<id>/[<column>=<value>/]*.parquet
    <table>/_published/<version>.json

Writes are atomic for readers, and a table supports one writer at a time. Nothing is overwritten
or deleted; :meth:`Warehouse.unused_folders` lists what an operator can clean up. Always read a table through
:meth:`Warehouse.read`, since Spark refuses to read a table's root directory once it holds multiple writes.
"""

from __future__ import annotations

import json
import logging
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.functions.values import quoted
from airledger.operators.frames import run_concurrently
from airledger.sources.folders import Folder, escape_glob
from airledger.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]

# Maps the newly written directories to the table's full directory list after the write.
_Arrange = Callable[[list[str]], list[str]]

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Publication:
    """The manifest of one table version. ``folders`` are relative to the table's root directory."""

    schema: dict
    partition_by: str | None
    folders: list[str]
    run_id: str | None
    published_at: float


class Warehouse:
    """Tables stored under one directory, which defaults to a new scratch directory on shared storage.

    Rows are rebalanced by the partition column before a write; otherwise every task would write a file to every
    partition. Pass ``clustered`` if the data is already distributed that way.

    With a ``run_id``, writes are idempotent: a write is skipped if the table's latest version was
    published by the same run. This makes it safe to retry an interrupted run or micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_path(spark, "warehouse"))
        self.run_id = run_id

    def for_run(self, run_id: str | None) -> Warehouse:
        """Return a warehouse at the same location that writes under the given run ID."""
        return Warehouse(self.spark, self.folder.location, run_id)

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""
        return self.folder.has(_publication_file(table, 1))

    def is_done(self, table: str) -> bool:
        """Return whether this run published the table's latest version."""
        return (
            self.run_id is not None
            and self.has(table)
            and self.publication(table).run_id == self.run_id
        )

    def publication(self, table: str) -> Publication:
        """Return the table's latest manifest."""
        version = self._publication_count(table)
        if version == 0:
            raise FileNotFoundError(f"No table {table} in {self.folder.location}")
        return self._read_publication(table, version)

    def tables(self) -> list[str]:
        """List the names of the published tables."""
        names = self.folder.entries() if self.folder.has() else []
        return [name for name in names if name.isidentifier() and self.has(name)]

    def unused_folders(self, table: str) -> list[str]:
        """List superseded or unpublished write directories. Only in-flight readers and writers still need them."""
        referenced_dirs = {
            folder.split("/")[0] for folder in self.publication(table).folders
        }
        write_dirs = self.folder.entries(table, "write-*")
        return [
            self.folder / f"{table}/{name}"
            for name in write_dirs
            if name not in referenced_dirs
        ]

    def read(
        self, table: str, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        Pass partition values as strings in ``partitions`` to prune all other partitions before file listing.
        """
        return self._scan(table, self.publication(table), partitions)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        check: Check | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table. ``check`` validates the written data and may raise to prevent publishing."""
        df = df if clustered else _cluster_by_partition(df, partition_by)
        return self._write(
            table, df, partition_by, lambda new_folders: new_folders, check
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently. Each is published independently."""
        results = run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, results))

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Append rows, matching columns by name and creating the table if it does not exist."""
        df, existing_folders = self._fit_to_table(
            table,
            df if clustered else _cluster_by_partition(df, partition_by),
            partition_by,
        )
        return self._write(
            table, df, partition_by, lambda new_folders: existing_folders + new_folders
        )

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, clustered: bool = False
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        df, existing_folders = self._fit_to_table(
            table,
            df if clustered else _cluster_by_partition(df, partition_by),
            partition_by,
        )

        def merge_folders(new_folders: list[str]) -> list[str]:
            replaced = set(map(_parse_partition_value, new_folders))
            return [
                folder
                for folder in existing_folders
                if _parse_partition_value(folder) not in replaced
            ] + new_folders

        return self._write(table, df, partition_by, merge_folders)

    def compact(self, table: str) -> DataFrame:
        """Compact the small files left by repeated appends into fewer, evenly sized files."""
        current = self.publication(table)
        df = self._scan(table, current).hint(
            "rebalance", *filter(None, [current.partition_by])
        )
        return self.for_run(current.run_id)._publish(
            table, df, current.partition_by, lambda new_folders: new_folders
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        merge_folders: _Arrange,
        check: Check | None = None,
    ) -> DataFrame:
        if self.is_done(table):
            return self.read(table)
        return self._publish(table, df, partition_by, merge_folders, check)

    def _publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        merge_folders: _Arrange,
        check: Check | None = None,
    ) -> DataFrame:
        """Write ``df``, build the table's directory list with ``merge_folders``, then validate and publish."""
        version = self._publication_count(table) + 1
        write_dir = f"write-{version}-{uuid4().hex[:12]}"
        df.write.parquet(self.folder / f"{table}/{write_dir}", partitionBy=partition_by)
        new_folders = [write_dir]
        if partition_by:
            new_folders = [
                f"{write_dir}/{name}"
                for name in self.folder.entries(f"{table}/{write_dir}", "*=*")
            ]
        publication = Publication(
            df.schema.jsonValue(),
            partition_by,
            merge_folders(new_folders),
            self.run_id,
            time.time(),
        )
        result = self._scan(table, publication)
        if check:
            check(result)
        self._write_publication(table, version, publication)
        log.info("Published %s", self.folder / table)
        return result

    def _write_publication(
        self, table: str, version: int, publication: Publication
    ) -> None:
        """Write a manifest. After appends, it lists only the directories added since a base version.

        The base is ``version`` with its lowest set bit cleared, so n appends store n log n names, read from log n files.
        """
        base_version = version & version - 1
        base_folders = (
            self._read_publication(table, base_version).folders if base_version else []
        )
        if not base_folders or publication.folders[: len(base_folders)] != base_folders:
            base_version, base_folders = 0, []
        manifest = asdict(
            replace(publication, folders=publication.folders[len(base_folders) :])
        )
        self.folder.create_text(
            _publication_file(table, version),
            json.dumps(manifest | {"extends": base_version}),
        )

    def _read_publication(self, table: str, version: int) -> Publication:
        manifest = json.loads(self.folder.read_text(_publication_file(table, version)))
        if base_version := manifest.pop("extends"):
            manifest["folders"][:0] = self._read_publication(
                table, base_version
            ).folders
        return Publication(**manifest)

    def _fit_to_table(
        self, table: str, df: DataFrame, partition_by: str | None
    ) -> tuple[DataFrame, list[str]]:
        """Validate schema and partitioning, then return ``df`` in table column order and the existing directories."""
        if not self.has(table):
            return df, []
        current = self.publication(table)
        table_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(current.schema)
        }
        if table_dtypes != dict(df.dtypes) or current.partition_by != partition_by:
            raise ValueError(
                f"The rows differ from table {table} in their columns or partitioning"
            )
        return df.select(*map(quoted, table_dtypes)), current.folders

    def _scan(
        self, table: str, publication: Publication, partitions: Collection | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(publication.schema)
        reader = self.spark.read.schema(schema)
        folders = [
            name
            for name in publication.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        paths = [escape_glob(self.folder / f"{table}/{folder}") for folder in folders]
        if not publication.partition_by:
            return reader.parquet(*paths)
        reader = reader.options(
            basePath=self.folder / table, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def _publication_count(self, table: str) -> int:
        """Count manifests by binary search, since a stream can publish too many to list efficiently."""

        def is_missing(version: int) -> bool:
            return not self.folder.has(_publication_file(table, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _cluster_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column, if any. Adaptive query execution splits large partitions across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df


def _publication_file(table: str, version: int) -> str:
    return f"{table}/_published/{version:09d}.json"


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rsplit("=", 1)[1]
    return None if value == _NULL_PARTITION else unquote(value)
