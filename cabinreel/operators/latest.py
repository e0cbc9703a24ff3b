"""Deduplicate rows, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.skew import SkewJoin


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the greatest `order_by` values (left to right, nulls lowest).

    Uses an aggregation, so duplicates of a hot key are combined before the shuffle and streaming
    input is supported. `extra_aggs` adds aggregates over all of a key's rows in the same pass.
    """
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    grouped = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_latest"), *agg_exprs
    )
    return grouped.select(*keys, "_latest.*", *extra_aggs)


def keep_latest_at_scale(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Apply `keep_latest` with bounded task sizes, for tables as large as the ratings table.

    The keys are scanned eagerly to size the tasks, so `rows` should be stored or materialized.
    """
    return SkewJoin(rows, *keys).aggregate(
        lambda df: keep_latest(df, keys, order_by, **extra_aggs)
    )
