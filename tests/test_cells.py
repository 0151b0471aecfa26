"""Tests for CSV cell splitting, parsing and type inference on well-formed and malformed synthetic text."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.functions import cells


def apply_to_texts(spark, column_fn, texts):
    return (
        spark.range(1)
        .select(F.transform(F.lit(list(texts)), lambda text: column_fn(text)))
        .first()[0]
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.text('a,"\n \\é'), min_size=1), min_size=20, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_cells_round_trips_csv_records(spark, records, quoting):
    def format_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
        return buffer.getvalue()[:-1]

    assert (
        apply_to_texts(spark, cells.split_cells, map(format_csv_line, records))
        == records
    )


def test_splitting_preserves_very_long_quoted_cell(spark):
    line = "1," + '"' + 'a,""' * 200_000 + '"'
    assert apply_to_texts(spark, cells.split_cells, [line]) == [["1", 'a,"' * 200_000]]
    assert apply_to_texts(spark, cells.split_records, [f"{line}\n2"]) == [[line, "2"]]


def test_clean_header_does_not_collapse_consecutive_separators(spark):
    assert apply_to_texts(
        spark, cells.clean_header, [" Start-Time ", "A  B*", "ÉTAT"]
    ) == ["start_time", "a__b_", "état"]


def test_only_exact_missing_value_markers_become_null(spark):
    assert set(
        apply_to_texts(
            spark, cells.null_if_missing, ["", "NA", "#N/A N/A", *cells.MISSING_MARKERS]
        )
    ) == {None}
    texts = [" NA", "na", " ", ",", "NA,N/A", "N"]
    assert apply_to_texts(spark, cells.null_if_missing, texts) == texts


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "cell_type, fitting, unfit",
    [
        (
            "int",
            {" -7 ": -7, "+2147483647": 2147483647},
            ["2147483648", "1.0", "1e3", "٣", "1\n"],
        ),
        (
            "bigint",
            {"007": 7, "2147483648": 2147483648},
            ["9223372036854775808", "1L", "- 1"],
        ),
        (
            "double",
            {" .5 ": 0.5, "5.": 5.0, "-1E+3": -1000.0, "1.7e308": 1.7e308},
            ["1d", "inf", "12,5", "1e999", "."],
        ),
        ("boolean", {"TRUE": True, " false ": False}, ["y", "1", "t"]),
        (
            "timestamp",
            {
                " 2024-02-29 ": datetime(2024, 2, 29),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2023-02-29",
                "2024",
                "2024-1-1",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
            ],
        ),
        ("string", {" a\tb\nc\\ ": " a b c\\ "}, []),
    ],
)
def test_cells_are_parsed_strictly(spark, configure, ansi, cell_type, fitting, unfit):
    configure({"spark.sql.ansi.enabled": ansi})
    values = apply_to_texts(
        spark, lambda cell: cells.parse_cell(cell, cell_type), [*fitting, *unfit]
    )
    assert values == [*fitting.values(), *[None] * len(unfit)]


def test_inferred_common_type_is_compatible_with_all_cells(spark):
    columns = {
        "bigint": ["1", "-2"],
        "double": ["1", "2.5"],
        "boolean": ["true", "False"],
        "string": ["1", "true"],
    }
    cells_df = spark.createDataFrame(
        [(name, cell) for name in columns for cell in columns[name]],
        "name string, cell string",
    )
    inferred_df = cells_df.groupBy("name").agg(
        cells.infer_common_type(F.bit_or(cells.sort_of(F.col("cell"))))
    )
    assert dict(inferred_df.collect()) == {name: name for name in columns}
