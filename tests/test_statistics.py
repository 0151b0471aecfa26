import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.functions import statistics
from airledger.operators.regression import fit_least_squares


def test_constant_column_statistics_are_exact_after_merging_partial_aggregates(spark):
    df = spark.range(0, 1_003, numPartitions=7).withColumn(
        "flat", F.lit(0.1) + F.col("id") * 0
    )
    result_df = df.agg(
        statistics.mean("flat"),
        statistics.spread("flat"),
        statistics.slope("flat", "id"),
        statistics.slope("id", "flat"),
        statistics.correlation("id", "flat"),
    )
    assert tuple(result_df.first()) == (0.1, None, 0.0, None, None)


@pytest.mark.parametrize(
    "r, n, expected", [(0.6, 18, 3.0), (0.6, 2, None), (-1.0, 18, None)]
)
def test_t_statistic(spark, r, n, expected):
    assert spark.range(1).select(statistics.t_statistic(F.lit(r), F.lit(n))).first()[
        0
    ] == pytest.approx(expected)


def test_least_squares_matches_numpy_across_extreme_feature_scales(spark):
    rng = np.random.default_rng(0)
    scales = np.array([1e12, 1e6, 1e-3])
    features = rng.normal(size=(200, 3)) + rng.normal(size=(200, 1))
    y = features @ [3, -2, 0.5] + 7 + rng.normal(size=200)
    records = [
        (index % 2, *row)
        for index, row in enumerate(np.column_stack([features * scales, y]).tolist())
    ]
    df = spark.createDataFrame(
        [*records, (0, None, 1.0, 1.0, 1e9)],
        "half int, a double, b double, c double, y double",
    )

    for fit in fit_least_squares(df, "y", ["a", "b", "c"], ["half"]).collect():
        x = features[fit.half :: 2]
        target = y[fit.half :: 2]
        (intercept, *slopes), (residual_sum_squares,), *_ = np.linalg.lstsq(
            np.column_stack([np.ones(100), x]), target
        )
        assert fit.row_count == 100
        assert fit.intercept == pytest.approx(intercept)
        assert [term.coefficient for term in fit.terms] * scales == pytest.approx(
            slopes
        )
        assert [term.standardized for term in fit.terms] == pytest.approx(
            slopes * x.std(axis=0) / target.std()
        )
        assert fit.r_squared == pytest.approx(
            1 - residual_sum_squares / (100 * target.var())
        )


def test_least_squares_drops_constant_and_collinear_predictors(spark):
    df = spark.range(10).selectExpr(
        "0.1d AS flat", "id * 0.1d AS x", "id * 0.3d + 1 AS same", "id * 0.2d + 5 AS y"
    )
    fit = fit_least_squares(df, "y", ["flat", "x", "same"]).first()
    assert [term.coefficient for term in fit.terms] == [None, pytest.approx(2), None]
    assert (fit.intercept, fit.r_squared) == pytest.approx((5, 1))
