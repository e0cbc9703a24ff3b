"""As-of join for point-in-time lookups by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_cols: Sequence[str],
    bucket_width: int = 65_536,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Adds `match`, a struct of `ts_col` and `value_cols`. Ties are broken by the greatest values.
    `ts_col` must be an integer column, and rows where it is null never match.

    To avoid processing a key's full history in one task, it is split into time buckets of
    `bucket_width`. Each is sorted separately and seeded with the last value from earlier buckets.
    """
    keys = list(keys)
    queries = left.select(*keys, ts_col).filter(all_not_null(ts_col))
    history = right.select(*keys, ts_col, *value_cols).filter(all_not_null(ts_col))
    history = SkewJoin(history, *keys).join(
        history, queries.select(keys).distinct(), "left_semi"
    )
    timeline = materialize(
        history.select(*keys, ts_col, F.struct(ts_col, *value_cols).alias("match"))
        .unionByName(queries, allowMissingColumns=True)
        .groupBy(*keys, ts_col)
        .agg(
            F.max("match").alias("match"),
            F.bool_or(F.isnull("match")).alias("is_asked"),
        )
        .withColumn("stretch", F.floor(F.col(ts_col) / bucket_width))
    )
    prior = (
        Window.partitionBy(keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_seeds = (
        timeline.groupBy(*keys, "stretch")
        .agg(F.max("match").alias("match"))
        .withColumn("match", F.max("match").over(prior))
    )
    # A seed row has a null timestamp, so it sorts first in its bucket.
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy(ts_col)
    matches = (
        timeline.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumn("match", F.max("match").over(bucket_window))
        .filter("is_asked")
        .select(*keys, ts_col, "match")
    )
    return (
        SkewJoin(left, *keys, ts_col)
        .join(left, matches, "left")
        .select(*left.columns, "match")
    )
