"""Statistical aggregates that handle constant and very short series safely.

Merging partial moments can give a constant column a tiny nonzero variance, so constants are detected
by comparing min and max. Functions that accept a ``window`` can also be used as window functions.
Two-column aggregates expect both columns to be non-null in the same rows.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variance(x: Column | str, window: WindowSpec | None = None) -> Column:
    """Check whether the column has more than one distinct value."""
    return _apply_window(F.max(x), window) > _apply_window(F.min(x), window)


def mean(x: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the mean, with no floating-point error for a constant column."""
    return F.when(has_variance(x, window), _apply_window(F.avg(x), window)).otherwise(
        _apply_window(F.min(x), window)
    )


def spread(x: Column | str) -> Column:
    """Return the sample standard deviation, or null for a constant column."""
    return F.when(has_variance(x), F.stddev_samp(x))


def slope(y: Column | str, x: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the least-squares slope of y on x: null if x is constant, or exactly 0 if only y is constant."""
    fitted_slope = F.when(
        has_variance(y, window), _apply_window(F.regr_slope(y, x), window)
    ).otherwise(0.0)
    return F.when(has_variance(x, window), fitted_slope)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``corr`` would raise)."""
    return F.try_divide(F.covar_samp(x, y), spread(x) * spread(y))


def t_statistic(r: Column, n: Column) -> Column:
    """Return Student's t-statistic for correlation r over n pairs, or null if n < 3 or the fit is perfect."""
    unexplained_variance = 1 - r * r
    return F.when(
        (n >= 3) & (unexplained_variance >= 1e-9),
        r * F.sqrt(F.try_divide(n - 2, unexplained_variance)),
    )


def weighted_mean(x: Column, weight: Column) -> Column:
    """Return the weighted mean, ignoring rows with a null value or weight."""
    return F.try_divide(F.sum(x * weight), F.sum(F.when(x.isNotNull(), weight)))
