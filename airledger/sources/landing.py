"""The landing zone: raw CSV files and JSON pages, exactly as delivered.

Every loader supports both storage formats:

* a directory of files: ``totals/*``, ``sectors/<sector>/*.csv`` and ``pages/<endpoint>/<page id>.json``;
* an archive of the same content in two tables: ``landing_lines``, with one row per CSV record,
  and ``indicator_pages``, with one row per page.
"""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.joins import skew_aware_join
from airledger.sources.csv_records import (
    assemble_records_from_blocks,
    split_files_into_records,
)
from airledger.sources.folders import Folder, escape_glob
from airledger.sources.recovery import (
    T,
    retry_without_unreadable,
    find_unreadable_paths,
)
from airledger.sources.schemas import SECTORS
from airledger.sources.tables import UNLIMITED_FILE_AGE, RawTables

log = logging.getLogger(__name__)

TOTALS_FOLDER = "totals/"
SECTORS_FOLDER = "sectors/"
PAGES_FOLDER = "pages/"

# Files up to this size are read by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 16 << 20

_ARCHIVE_TABLES = ("landing_lines.parquet", "indicator_pages.parquet")

# Characters that may be percent-encoded in stored paths. The percent sign must be decoded last.
_ESCAPES = {"_": "%5F", ".": "%2E", ":": "%3A", "%": "%25"}


def encode_landing_path(path: str) -> str:
    """Percent-encode a file's path for storage in a landing directory. Loaders report the original path.

    Spark ignores names that start with ``_`` or ``.`` or end in ``._COPYING_``, and Hadoop rejects ``:``.
    """
    return re.sub(
        r"[%:]|(?<![^/])[_.]|\.(?=_COPYING_)", lambda match: _ESCAPES[match[0]], path
    )


class LandingZone(ABC):
    """Base class for landing zones. Paths are relative to the zone, and content reads skip those in ``unreadable``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.unreadable: list[str] = []
        self.is_partial = False
        if not self.folder.has():
            raise FileNotFoundError(f"No landing zone at {self.folder.location}")

    @staticmethod
    def open(spark: SparkSession, location: str) -> LandingZone:
        """Open the landing zone at ``location``, detecting its storage format."""
        archive = LandingArchive(spark, location)
        return (
            archive
            if any(map(archive.folder.has, _ARCHIVE_TABLES))
            else LandingFolder(spark, location)
        )

    @abstractmethod
    def files(self, subfolder: str = "") -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of each file."""

    @abstractmethod
    def records(self, subfolder: str, max_file_bytes: int | None = None) -> DataFrame:
        """Return ``path``, ``line_no`` and ``line`` for each non-blank CSV record, numbered from 1 per file."""

    @abstractmethod
    def pages(self) -> DataFrame:
        """Return ``page_id``, ``endpoint`` and ``body`` for each response from the statistics API."""

    def attempt(self, load: Callable[[], T]) -> T:
        """Run a load from this zone, skipping any files found to be unreadable."""
        return load()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only metadata."""
        entries = (*_ARCHIVE_TABLES, TOTALS_FOLDER, SECTORS_FOLDER, PAGES_FOLDER)
        listing = self._load(
            "binaryFile", [name for name in entries if self.folder.has(name)]
        )
        count, digest = listing.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count}:{digest}"

    def _load(self, file_format: str, entries: Sequence[str], **options) -> DataFrame:
        paths = [escape_glob(self.folder / name) for name in entries]
        return self.spark.read.load(
            paths, file_format, recursiveFileLookup=True, **options
        )


class LandingArchive(LandingZone):
    """A landing zone backed by record and page tables, read from ``location`` unless ``tables`` is given."""

    def __init__(
        self, spark: SparkSession, location: str, tables: RawTables | None = None
    ):
        super().__init__(spark, location)
        self._tables = tables or RawTables.open(spark, self.folder.location)

    def files(self, subfolder: str = "") -> DataFrame:
        size = F.sum(F.octet_length("line") + 1)
        return self.records(subfolder).groupBy("path").agg(size.alias("size_bytes"))

    def records(self, subfolder: str, max_file_bytes: int | None = None) -> DataFrame:
        lines = self._tables["landing_lines"].filter(
            F.col("path").startswith(subfolder)
        )
        if max_file_bytes is None:
            return lines
        oversized_files = self.files(subfolder).filter(
            F.col("size_bytes") > max_file_bytes
        )
        return skew_aware_join(lines, oversized_files, ["path"], "left_anti")

    def pages(self) -> DataFrame:
        return self._tables["indicator_pages"].select("page_id", "endpoint", "body")


class LandingFolder(LandingZone):
    """A landing zone backed by plain files, optionally restricted to the stored paths in ``only``.

    Spark ignores empty files and names that start with ``_`` or ``.``, so a file can be uploaded under a hidden
    name and renamed once complete. Loads log a warning for hidden names. To load a file with such
    a name, store it under the path returned by :func:`encode_landing_path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        only: Sequence[str] | None = None,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        max_record_bytes: int = WHOLE_FILE_BYTES,
    ):
        super().__init__(spark, location)
        self.is_partial = only is not None
        self._only = only
        self._small = F.col("size_bytes") <= whole_file_bytes
        self._max_record_bytes = max_record_bytes

    def files(self, subfolder: str = "") -> DataFrame:
        return self._read("binaryFile", subfolder).select("path", "size_bytes")

    def arrivals(self, subfolder: str, max_files_per_batch: int) -> DataFrame:
        """Stream the ``path`` and ``stored_path`` of each new file in a subfolder, which need not exist yet."""
        self._warn_of_hidden_files(subfolder)
        reader = self.spark.readStream.format("binaryFile").schema(
            self._load("binaryFile", []).schema
        )
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        pattern = f"{escape_glob(self.folder.location)}/{{{subfolder.rstrip('/')}}}"
        return self._with_paths(reader.load(pattern, **options)).select(
            "path", "stored_path"
        )

    def records(self, subfolder: str, max_file_bytes: int | None = None) -> DataFrame:
        if not self.is_partial:
            self._warn_of_hidden_files(subfolder)
        size_filter = (
            F.lit(True)
            if max_file_bytes is None
            else F.col("size_bytes") <= max_file_bytes
        )
        records = split_files_into_records(
            self._texts(subfolder, wholetext=True).filter(size_filter & self._small)
        )
        if self.files(subfolder).filter(size_filter & ~self._small).isEmpty():
            return records
        lines = self._texts(subfolder, lineSep="\n").filter(size_filter & ~self._small)
        return records.unionByName(
            assemble_records_from_blocks(lines, self._max_record_bytes)
        )

    def attempt(self, load: Callable[[], T]) -> T:
        return retry_without_unreadable(load, self._find_unreadable)

    def pages(self) -> DataFrame:
        path_pattern = rf"\A{PAGES_FOLDER}([^/]+)/(\d{{1,18}})\.json\z"
        return (
            self._texts(PAGES_FOLDER, wholetext=True)
            .filter(F.col("path").rlike(path_pattern))
            .select(
                F.regexp_extract("path", path_pattern, 2)
                .try_cast("bigint")
                .alias("page_id"),
                F.regexp_extract("path", path_pattern, 1).alias("endpoint"),
                F.col("value").alias("body"),
            )
        )

    def _warn_of_hidden_files(self, subfolder: str) -> None:
        for folder in (
            TOTALS_FOLDER,
            *(f"{SECTORS_FOLDER}{sector}/" for sector in SECTORS),
        ):
            if folder.startswith(subfolder) and self.folder.has(folder):
                for name in self.folder.entries(folder, "[_.]*"):
                    log.warning(
                        "%s is hidden; to have it read, name it %s",
                        folder + name,
                        encode_landing_path(name),
                    )

    def _find_unreadable(self) -> None:
        """Record unreadable files. Small reads are all-or-nothing; a large file's lines must sum to its size."""
        ignore_options = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
        small_files = self._read("text", "", wholetext=True, **ignore_options).filter(
            self._small & F.isnotnull("value")
        )
        lines = self._read("text", "", lineSep="\n", **ignore_options).filter(
            ~self._small
        )
        # Allow three bytes for a byte order mark, which the reader strips.
        missing_bytes = F.col("size_bytes") - F.sum(F.octet_length("value") + 1) - 3
        large_files = (
            lines.groupBy("path", "size_bytes")
            .agg(missing_bytes.alias("missing"))
            .filter("missing <= 0")
        )
        self.unreadable = find_unreadable_paths(
            self.files(), small_files.select("path").union(large_files.select("path"))
        )

    def _texts(self, subfolder: str, **options) -> DataFrame:
        return self._read("text", subfolder, **options).filter(
            ~F.col("path").isin(self.unreadable)
        )

    def _read(self, file_format: str, subfolder: str, **options) -> DataFrame:
        """Read files with metadata columns. Filters on them prune the listing, so skipped files are never read."""
        if self._only is None:
            entries = [subfolder] if self.folder.has(subfolder) else []
        else:
            entries = [path for path in self._only if path.startswith(subfolder)]
        metadata_columns = {
            "size_bytes": F.col("_metadata.file_size"),
            "block": F.col("_metadata.file_block_start"),
        }
        return self._with_paths(
            self._load(file_format, entries, **options).withColumns(metadata_columns)
        )

    def _with_paths(self, files: DataFrame) -> DataFrame:
        path = stored_path = self.folder.path_of_row()
        for character, escaped in _ESCAPES.items():
            path = F.replace(path, F.lit(escaped), F.lit(character))
        return files.withColumns({"path": path, "stored_path": stored_path})
