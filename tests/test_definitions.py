"""Compare each job with its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from airledger.cli import JOBS
from airledger.definitions import load_definition
from airledger.operators.limits import BROADCAST_BYTES, ROWS_PER_TASK
from tests import builders, odd_data
from tests.comparison import assert_matches_sql

JOB_PACKAGES = {name: job.__module__.split(".")[1] for name, job in JOBS.items()}
JOBS_WITH_SQL = [
    name
    for name, package in JOB_PACKAGES.items()
    if (files("airledger") / package / f"sql/{name}.sql").is_file()
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since small jobs spend most of their time in query planning."""
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_dir")
    else:
        write_data = odd_data.write if request.param == "odd" else builders.write_tables
        data_dir = write_data(tmp_path_factory.mktemp(request.param))

    def compare_with_sql(name: str) -> None:
        result_df = JOBS[name](spark.newSession(), data_dir)
        row_count = assert_matches_sql(
            result_df, load_definition(f"{JOB_PACKAGES[name]}.{name}"), data_dir
        )
        assert (
            row_count or request.param == "empty"
        ), "agreeing on no rows proves nothing"

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case["job"]: pool.submit(compare_with_sql, case["job"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "job, rows_per_task",
    [
        ("per_capita_rank_shift", 2),
        ("low_income_renewables", 1),
        ("populous_low_emitters", 2),
        ("yoy_anomalies", 5),
        ("fct_emissions_by_country", 8_000),
        ("infer_column_types", 1),
    ],
)
def test_job_matches_sql_definition_with_large_data_strategies(
    spark, configure, tmp_path, job, rows_per_task
):
    configure(
        {
            ROWS_PER_TASK: rows_per_task,
            BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    data_dir = odd_data.write(tmp_path)
    assert assert_matches_sql(
        JOBS[job](spark, data_dir),
        load_definition(f"{JOB_PACKAGES[job]}.{job}"),
        data_dir,
    )


def test_only_separately_tested_jobs_lack_sql_definition():
    assert set(JOBS) - set(JOBS_WITH_SQL) == {
        "approx_emission_percentiles",
        "approx_facility_counts",
        "atmospheric_validation",
        "climate_clusters",
        "refresh_raw_store",
        "stream_landing_files",
    }
