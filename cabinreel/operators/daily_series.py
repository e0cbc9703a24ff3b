"""Daily time series. With one row per date, they are small enough to sort in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_days(df: DataFrame, at_least: int = 1) -> DataFrame:
    """Fill gaps between the first and last `date`, setting all other columns to 0.

    A series shorter than `at_least` days is padded with earlier dates.
    """
    measures = [name for name in df.columns if name != "date"]
    series_start = f"least(date, max(date) OVER () - {at_least - 1})"
    gap_start = F.expr(f"coalesce(lag(date) OVER (ORDER BY date) + 1, {series_start})")
    return (
        df.withColumn("_since", gap_start)
        .withColumn("_day", F.explode(F.sequence("_since", "date")))
        .selectExpr(
            "_day AS date",
            *(f"if(_day = date, {name}, 0) AS {name}" for name in measures),
        )
    )
