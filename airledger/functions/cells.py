"""Expressions for splitting CSV text into records and cells and parsing cells into typed values.

Spark's CSV reader applies one schema to all files by position. Each landed file has its own
header, so records are split into arrays here and mapped to columns by header name later.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and statistics tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps each cell type to the Spark type used to store it.
SPARK_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

# A cast alone is too lenient: it accepts "1d" and "inf" as doubles and "2020" as a timestamp.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
    "timestamp": r"\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?",
}

# Bit flags for inferred cell types.
_WHOLE, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8

# A quote opens a quoted field only at the start of a field. Possessive quantifiers
# keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'(?!\r(?:\n|\z))(?:[^"\n]++|(?<![^,\n]){_OPEN_QUOTE_PATTERN}"?+|")++'
)
_CELL_PATTERN = rf'((?:{_OPEN_QUOTE_PATTERN}")?+[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def split_records(text: Column) -> Column:
    """Split CSV text into non-blank records. A newline inside quotes does not end a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_cells(record: Column) -> Column:
    """Split a CSV record into cells and unquote them."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",", -1)
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def clean_header(cell: Column) -> Column:
    """Normalize a header cell to a column name: trim, lowercase, and replace spaces, ``-`` and ``*`` with ``_``."""
    return F.translate(F.lower(F.btrim(cell, F.lit(" \t\r\n"))), " -*", "___")


def null_if_missing(cell: Column) -> Column:
    """Replace any value in ``MISSING_MARKERS`` with null."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def cast_cell(cell: Column, cell_type: str) -> Column:
    """Cast a cell that is known to be valid for its type. In strings, replace tabs and newlines with spaces."""
    if cell_type == "string":
        return F.replace(
            F.replace(cell, F.lit("\t"), F.lit(" ")), F.lit("\n"), F.lit(" ")
        )
    return cell.try_cast(SPARK_TYPES[cell_type])


def parse_cell(cell: Column, cell_type: str) -> Column:
    """Parse a cell as ``cell_type``, returning null if it is invalid. Leading and trailing spaces are allowed."""
    value = cast_cell(cell, cell_type)
    if cell_type == "string":
        return value
    is_valid = cell.rlike(rf"\A *+{_TYPE_PATTERNS[cell_type]} *+\z")
    if cell_type == "double":
        # "1e999" matches the pattern but overflows to infinity.
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value)


def sort_of(cell: Column) -> Column:
    """Return the bit flag of the first matching type (bigint, double, boolean, string), or null for a null cell."""

    def matches_type(cell_type: str) -> Column:
        return parse_cell(cell, cell_type).isNotNull()

    # Check the first character to skip regex matching for most string values.
    may_be_number = cell < "A"
    may_be_boolean = may_be_number | F.contains(F.lit("tTfF"), F.left(cell, F.lit(1)))
    return (
        F.when(cell.isNull(), None)
        .when(may_be_number & matches_type("bigint"), _WHOLE)
        .when(may_be_number & matches_type("double"), _DECIMAL)
        .when(may_be_boolean & matches_type("boolean"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def infer_common_type(type_flags: Column) -> Column:
    """Infer a column's type from the bitwise OR of its cells' type flags. Default to double if it has no values."""
    type_flags = F.zeroifnull(type_flags)
    return (
        F.when(type_flags == _WHOLE, "bigint")
        .when(type_flags.isin(0, _DECIMAL, _WHOLE | _DECIMAL), "double")
        .when(type_flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )
