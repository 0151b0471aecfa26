"""Helpers for writing small synthetic test inputs."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def write_rows(path: Path, table: str, rows: Sequence[Mapping | tuple]) -> None:
    """Write one Parquet file for a table. Each row is a tuple of all columns or a dict (omitted columns are null)."""
    columns = SCHEMAS[table]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= columns.keys() for record in records)
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: Sequence) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    assert rows.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def write_files(
    folder: Path, files: Mapping[str, Sequence[str]], pages: Sequence[tuple] = ()
) -> str:
    """Write a landing directory from a path-to-records mapping and ``(page_id, endpoint, body)`` tuples."""
    contents = {
        path: "".join(f"{line}\n" for line in lines) for path, lines in files.items()
    }
    contents |= {
        f"pages/{endpoint}/{page_id}.json": body
        for page_id, endpoint, body in pages
        if body
    }
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def write_archive(
    folder: Path,
    files: Mapping[str, Sequence[str]],
    pages: Sequence[tuple] = (),
    **rows,
) -> str:
    """Write the same inputs as :func:`write_files` as archive tables, alongside the other input tables."""
    return write_tables(
        folder,
        landing_lines=[
            (path, line_number, line)
            for path, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ],
        indicator_pages=[
            (page_id, endpoint, None, body) for page_id, endpoint, body in pages
        ],
        **rows,
    )
