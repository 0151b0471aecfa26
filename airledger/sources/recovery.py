"""Recovery from loads that fail on unreadable files.

Spark can ignore corrupt files, but it does not report them and keeps any partially read data. Loads therefore
fail fast. Only after a failure are the files checked individually and the load retried without the unreadable ones.
"""

import logging
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

T = TypeVar("T")

UNREADABLE = "unreadable"

# Exceeding this limit indicates a storage failure rather than individual corrupt files.
MAX_UNREADABLE_FILES = 1_000


def retry_without_unreadable(
    load: Callable[[], T], exclude_unreadable: Callable[[], None]
) -> T:
    """Run ``load``. On a file read error, call ``exclude_unreadable`` and retry once."""
    try:
        return load()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    exclude_unreadable()
    return load()


def find_unreadable_paths(
    listed_files: DataFrame, readable_files: DataFrame
) -> list[str]:
    """Return the listed paths that could not be read in full, logging a warning for each."""
    unreadable = (
        listed_files.select("path")
        .join(readable_files, "path", "left_anti")
        .take(MAX_UNREADABLE_FILES + 1)
    )
    if len(unreadable) > MAX_UNREADABLE_FILES:
        raise OSError(
            f"Over {MAX_UNREADABLE_FILES} files cannot be read, among them {unreadable[0].path}"
        )
    for (path,) in unreadable:
        log.warning("%s cannot be read and is left out", path)
    return [path for (path,) in unreadable]
