"""Equal-width histograms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.totals import cross_join_scalars


def histogram(
    df: DataFrame, column: str, bins: int, count_col: str = "count"
) -> DataFrame:
    """Count non-null values in equal-width bins spanning min to max, numbered from 0.

    Empty bins are kept and the last bin includes its upper edge. A constant column gets a range
    of width 1 centred on its value. The result is empty if there are no non-null values.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = df.select(F.col(column).cast("double").alias("value")).dropna()
    bounds = values.selectExpr(
        "min(value) - if(min(value) = max(value), 0.5D, 0D) AS low",
        "if(min(value) = max(value), 1D, max(value) - min(value)) AS width",
    )
    binned = cross_join_scalars(values, bounds).selectExpr(
        f"least(floor((value - low) * {bins} / width), {bins - 1}) AS bin",
        "1 AS members",
    )
    all_bins = df.sparkSession.range(0, bins, 1, 1).selectExpr(
        "id AS bin", "0 AS members"
    )
    counts = (
        binned.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("members").alias(count_col))
    )
    return (
        cross_join_scalars(counts, bounds)
        .filter(all_not_null("low"))
        .selectExpr(
            "int(bin) AS bin",
            f"low + bin * width / {bins} AS bin_start",
            f"low + (bin + 1) * width / {bins} AS bin_end",
            f"`{count_col}`",
        )
        .orderBy("bin")
    )
