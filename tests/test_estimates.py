"""Compare the approximate aggregation jobs with exact results."""

from math import ceil, floor

import pytest

from airledger.analytics import jobs
from airledger.definitions import expand_includes
from tests import builders, odd_data
from tests.comparison import connect_duckdb

EXACT_COUNTS_SQL = """
SELECT sector, year(start_time) AS year, count(DISTINCT facility.rowid), count(DISTINCT source_id),
    count(DISTINCT parent_name)
FROM sector_sources AS facility LEFT JOIN sector_ownership USING (sector, source_id)
WHERE source_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY ROLLUP (sector, year)
HAVING count(*) > 0
"""

SORTED_TONNES_SQL = expand_includes("""
SELECT sector, subsector, gas, emission_year, list(tonnes ORDER BY tonnes)
FROM (
    SELECT sector, subsector, gas, emission_year, source_id, sum(emissions_quantity) AS tonnes
    FROM {{ sources.sector_sources }}
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
""")


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return (
        odd_data.write(tmp_path)
        if request.param == "odd"
        else builders.write_tables(tmp_path)
    )


def test_approx_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).sql(EXACT_COUNTS_SQL).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in jobs.approx_facility_counts(spark, data_dir).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (row_count, *estimates) in actual.items():
        assert row_count == exact[group][0]
        assert estimates == pytest.approx(exact[group][1:], rel=0.05)


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in connect_duckdb(data_dir).sql(SORTED_TONNES_SQL).fetchall()
    }
    actual = {
        row[:4]: row[4:]
        for row in jobs.approx_emission_percentiles(spark, data_dir).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (count, *estimates) in actual.items():
        assert count == len(exact[group])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(floor((quantile - 0.01) * count), 1)
            max_rank = ceil((quantile + 0.01) * count)
            assert (
                pytest.approx(estimate, rel=1e-9)
                in exact[group][min_rank - 1 : max_rank]
            )
