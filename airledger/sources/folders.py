"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop-compatible file system: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._new_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the directory itself if no name is given."""
        return self._fs.exists(self._new_path(self / name))

    def entries(self, name: str = "", pattern: str = "*") -> list[str]:
        """List the names matching a glob pattern in this directory or a subdirectory, without recursing."""
        statuses = self._fs.listStatus(
            self._new_path(self / name), self._new_filter(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def path_of_row(self) -> Column:
        """Return each row's source file path relative to this directory, for a scan of files under it."""
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        return F.substr(file_path, F.lit(len(self.location) + 2))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a fully written file. Raises ``FileExistsError`` if the target already exists."""
        target = self._new_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._new_path(self / name), target
        ):
            raise FileExistsError(self / new_name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it when the context exits."""
        location = self / f"{prefix}-{uuid4().hex}"
        temp_path = self._new_path(location)
        self._fs.mkdirs(temp_path)
        try:
            yield location
        finally:
            self._fs.delete(temp_path, True)
