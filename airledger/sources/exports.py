"""Export results to files and external databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Writer options that make each format readable by common tools.
FILE_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_files(rows: DataFrame, output_dir: str, file_format: str = "parquet") -> None:
    """Write the rows to a new directory, failing if it already exists."""
    rows.write.save(
        output_dir, file_format, "errorifexists", **FILE_FORMATS[file_format]
    )


def to_database(
    rows: DataFrame,
    url: str,
    table: str,
    replace: bool = False,
    connections: int = 8,
    batch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append to or overwrite a database table over JDBC, creating the table if it does not exist.

    The JDBC driver must be on Spark's classpath. Each connection commits independently,
    so write to a staging table first if the load must be atomic.
    """
    options = {
        "numPartitions": str(connections),
        "batchsize": str(batch_size),
        **(properties or {}),
    }
    rows.write.jdbc(url, table, "overwrite" if replace else "append", options)
