"""Column normalization: z-scores and weighted sums of min-max scaled columns."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.totals import with_totals

# Relative tolerance below which differences are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-13


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, exactly 0 for equal values under any partitioning."""
    has_variance = (
        f"max({column}) - min({column}) > abs(max({column})) * {_FLOAT_TOLERANCE}"
    )
    return F.expr(f"stddev_samp({column}) * if({has_variance}, 1, 0)")


def with_z_score(df: DataFrame, column: str, output_col: str = "z_score") -> DataFrame:
    """Add a z-score using the sample standard deviation, or null if the column is constant."""
    with_stats = with_totals(df, _mean=F.avg(column), _deviation=sample_stddev(column))
    z_score = F.try_divide(F.col(column) - F.col("_mean"), "_deviation")
    return with_stats.withColumn(output_col, z_score).drop("_mean", "_deviation")


def with_min_max_blend(
    df: DataFrame, weights: Mapping[str, float], output_col: str
) -> DataFrame:
    """Add a weighted sum of columns, each min-max scaled to [0, 1] over all of `df`.

    The result is null for rows with a null input, and for all rows if any column is constant.
    """
    bounds, terms = {}, []
    for column, weight in weights.items():
        min_col = f"_least_{column}"
        range_col = f"_width_{column}"
        bounds[min_col] = F.min(column)
        bounds[range_col] = F.max(column) - F.min(column)
        terms.append(F.try_divide(F.col(column) - F.col(min_col), range_col) * weight)
    return (
        with_totals(df, **bounds)
        .withColumn(output_col, reduce(add, terms))
        .drop(*bounds)
    )
