from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.operators.limits import ROWS_PER_TASK
from airledger.operators.ranking import top_per_group, with_percentiles, with_ranks
from airledger.sources.scratch import checkpoint
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(params=[3, 60, 10_000])
def any_task_size(request, configure):
    """Vary the rows-per-task limit from small enough to force many range buckets to large enough to need none."""
    configure({ROWS_PER_TASK: request.param})


@pytest.fixture(scope="module")
def values():
    """Return skewed records: one large group and a few small ones, with a third of the values identical."""
    rng = Random(0)
    edge_values = [None, -0.0, 0.1, 1e-300, -1e300]
    records = [
        (
            rng.choice("aaaaab"),
            f'é{number % 150}"',
            rng.choice([0.0, rng.choice(edge_values), rng.gauss(0, 1)]),
        )
        for number in range(600)
    ]
    return [*records, ("lone", "x", 5.0), ("pair", "x", 1.0), ("pair", "y", 2.0)]


@pytest.fixture(scope="module")
def rows(spark, values):
    return checkpoint(
        spark.createDataFrame(values, "team string, name string, value double")
    )


def test_rank_is_one_plus_count_of_preceding_rows(rows, values, any_task_size):
    def compute_rank(row, sort_key):
        return 1 + sum(
            other[0] == row[0] and sort_key(other) < sort_key(row) for other in values
        )

    def value_asc_key(row):
        return row[2] is not None, row[2] or 0

    def value_desc_name_asc_key(row):
        return row[2] is not None, -(row[2] or 0), row[1]

    orderings = {"up": F.col("value"), "down": F.struct(F.negative("value"), "name")}
    expected = [
        (
            *row,
            compute_rank(row, value_asc_key),
            compute_rank(row, value_desc_name_asc_key),
        )
        for row in values
    ]
    assert_same_rows(with_ranks(rows, ["team"], orderings), expected)


@pytest.mark.parametrize("by", [["team"], []])
def test_percentiles_are_exact(rows, values, by, any_task_size):
    quantiles = [0.0, 0.05, 0.5, 0.9, 1.0]
    result_df = with_percentiles(
        rows, by, {f"p{n}": ("value", p) for n, p in enumerate(quantiles)}
    )

    def compute_percentiles(team):
        return np.quantile(
            [v for t, _, v in values if v is not None and (t == team or not by)],
            quantiles,
        ).tolist()

    assert_same_rows(
        result_df, [(*row, *compute_percentiles(row[0])) for row in values]
    )


def test_ranking_distributes_skewed_group_across_tasks(spark, configure):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", ROWS_PER_TASK: 200}
    )
    df = spark.range(30_000).select(
        F.lit("all").alias("team"), F.expr("if(id % 2 = 0, 7, id) AS value")
    )
    ranked_df = with_ranks(df, ["team"], {"rank": F.col("value")})
    partition_sizes_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("rank") > 0)
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 30_000 / 4


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    top_df = top_per_group(rows, ["team"], [F.desc("value")], 1)
    assert ", 1, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df.filter("team = 'pair'"), [("pair", "y", 2.0, 1)])
