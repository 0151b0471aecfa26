"""Test the landing zone readers with synthetic edge-case files."""

from random import Random

import pytest

from airledger.sources.landing import LandingFolder, LandingZone
from tests import builders, odd_data
from tests.comparison import assert_same_rows

# These settings split every file into blocks of a few lines.
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "40",
    "spark.sql.files.maxPartitionNum": "8",
}


@pytest.fixture(params=["whole", "in blocks"])
def open_folder(request, spark, configure):
    if request.param == "whole":
        return lambda folder: LandingFolder(spark, folder)
    configure(SMALL_PARTITION_CONF)
    return lambda folder: LandingFolder(spark, folder, whole_file_bytes=0)


def enumerate_lines(files):
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_records_round_trip(open_folder, tmp_path):
    files = odd_data.make_landed_files(Random(1))
    zone = open_folder(builders.write_files(tmp_path / "zone [1] 100%", files))
    assert_same_rows(zone.records(""), enumerate_lines(files))


def test_quoted_field_can_span_multiple_blocks(open_folder, tmp_path):
    embedded_csv = "\n".join(f'{i},""x"",y\n' for i in range(40))
    files = {"a.csv": ["a,b", f'1,"{embedded_csv}","\n"', '2,"\n","\n",c', "3,d"]}
    assert_same_rows(
        open_folder(builders.write_files(tmp_path, files)).records(""),
        enumerate_lines(files),
    )


def test_quote_inside_unquoted_field_is_literal(open_folder, tmp_path):
    files = {
        "a.csv": [
            "a,b",
            '1,5" pipe',
            *(f"{i},x" for i in range(30)),
            '2,7" pipe,"x\ny"',
            "3,z",
        ]
    }
    assert_same_rows(
        open_folder(builders.write_files(tmp_path, files)).records(""),
        enumerate_lines(files),
    )


def test_strips_bom_crlf_terminators_and_blank_lines(open_folder, tmp_path):
    (tmp_path / "a.csv").write_bytes('﻿a,b\r\n\r\n1,"x\r\n\r\ny"\r\n\n\n2,z'.encode())
    expected = enumerate_lines({"a.csv": ["a,b", '1,"x\r\n\r\ny"', "2,z"]})
    assert_same_rows(open_folder(str(tmp_path)).records(""), expected)


def test_folder_and_archive_list_file_sizes_and_skip_large_files(spark, landing):
    zone = LandingZone.open(
        spark,
        landing(
            {"totals/ten": ["1234", "é12"], "totals/eleven": ["1234567890"], "x": ["x"]}
        ),
    )
    assert_same_rows(zone.files("totals/"), [("totals/ten", 10), ("totals/eleven", 11)])
    assert_same_rows(
        zone.records("totals/", max_file_bytes=10),
        [("totals/ten", 1, "1234"), ("totals/ten", 2, "é12")],
    )


def test_folder_and_archive_return_pages(spark, landing):
    pages = [(7, "country", "[{},\n[]]"), (12, "indicator", "[")]
    assert_same_rows(LandingZone.open(spark, landing(pages=pages)).pages(), pages)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    zone = LandingZone.open(
        spark, builders.write_files(tmp_path, {"totals/a.csv": ["a"]})
    )
    initial_fingerprint = zone.fingerprint()
    assert zone.fingerprint() == initial_fingerprint
    builders.write_files(tmp_path, {"totals/a.csv": ["ab"]})
    assert zone.fingerprint() != initial_fingerprint


def test_missing_location_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingZone.open(spark, str(tmp_path / "nowhere"))
