"""Per-group ordinary least squares regression, computed in a single aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.statistics import spread
from airledger.functions.values import all_not_null

# A predictor is collinear if earlier predictors leave less than this fraction of its variance unexplained.
_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Regress the target on the predictors with an intercept, skipping rows where any of them is null.

    Returns ``row_count``, ``intercept``, ``r_squared`` and ``terms`` per group. ``terms`` is an array with the
    ``term``, ``coefficient`` and ``standardized`` coefficient of each predictor. Predictors that are constant
    or collinear with earlier ones are excluded and get null coefficients. A constant target gives
    coefficients of 0 and a null ``r_squared``. ``design`` is used by :func:`leverage`.

    The normal equations are solved on the correlation matrix, so differences in column scale cannot
    reduce precision.
    """
    columns = [*predictors, target]
    target_index = len(predictors)
    moments_df = (
        df.filter(all_not_null(*columns))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*map(spread, columns)).alias("spreads"),
            F.array(
                *(
                    F.array(*(F.covar_samp(*sorted((a, b))) for b in columns))
                    for a in columns
                )
            ).alias("covariances"),
        )
    )
    means = F.col("means")
    stddevs = F.col("spreads")
    solved = F.col("solved")

    def to_correlation(covariance: Column, i: Column, j: Column) -> Column:
        return F.zeroifnull(F.try_divide(covariance, stddevs[i] * stddevs[j]))

    correlations = _map_entries(F.col("covariances"), to_correlation)
    # Augment with the identity matrix, which elimination turns into the inverse of the correlation matrix.
    identity = _map_entries(
        F.col("covariances"), lambda _, i, j: (i == j).cast("double")
    )
    augmented = F.zip_with(
        correlations, identity, lambda row, identity_row: F.concat(row, identity_row)
    )
    fit_df = moments_df.withColumn(
        "solved", F.aggregate(F.lit(list(range(target_index))), augmented, _eliminate)
    )

    def build_term(name: Column, i: Column) -> Column:
        standardized = F.when(solved[i][i] == 1, solved[i][target_index])
        coefficient = F.try_divide(
            standardized * F.zeroifnull(stddevs[target_index]), stddevs[i]
        )
        return F.struct(
            name.alias("term"),
            coefficient.alias("coefficient"),
            standardized.alias("standardized"),
        )

    mean_contributions = F.zip_with(
        "terms.coefficient",
        means,
        lambda coefficient, mean: F.zeroifnull(coefficient * mean),
    )
    return fit_df.withColumn(
        "terms", F.transform(F.lit(list(predictors)), build_term)
    ).select(
        *group_cols,
        "row_count",
        F.aggregate(
            mean_contributions, means[target_index], lambda acc, x: acc - x
        ).alias("intercept"),
        F.when(
            stddevs[target_index].isNotNull(), 1 - solved[target_index][target_index]
        ).alias("r_squared"),
        "terms",
        F.struct(means, stddevs, solved).alias("design"),
    )


def leverage(predictors: Sequence[str]) -> Column:
    """Compute the leverage (hat matrix diagonal, from 0 to 1) of a training row joined to its fitted model."""
    design = F.col("design")
    num_rows = F.col("row_count")
    indices = range(len(predictors))
    z_scores = [
        F.when(
            F.col("terms.coefficient")[i].isNotNull(),
            (F.col(name) - design["means"][i]) / design["spreads"][i],
        )
        for i, name in enumerate(predictors)
    ]
    quadratic_terms = (
        z_scores[i] * z_scores[j] * design["solved"][i][len(predictors) + 1 + j]
        for i in indices
        for j in indices
    )
    return 1 / num_rows + F.try_divide(
        sum(map(F.zeroifnull, quadratic_terms)), num_rows - 1
    )


def _map_entries(
    matrix: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    return F.transform(
        matrix, lambda row, i: F.transform(row, lambda value, j: func(value, i, j))
    )


def _eliminate(matrix: Column, k: Column) -> Column:
    """Apply one Gauss-Jordan elimination step, unless predictor ``k`` has no residual variance."""

    def update_entry(value: Column, i: Column, j: Column) -> Column:
        scaled = F.try_divide(matrix[k][j], matrix[k][k])
        return F.when(i == k, scaled).otherwise(value - matrix[i][k] * scaled)

    return F.when(
        matrix[k][k] > _TOLERANCE, _map_entries(matrix, update_entry)
    ).otherwise(matrix)
