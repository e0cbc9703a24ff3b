"""Find a column's heavy hitters without shuffling its distinct values."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.totals import cross_join_scalars
from cabinreel.runtime.lineage import materialize


def frequent_values(
    df: DataFrame, column: str, min_support: float, sketches_per_merge: int = 512
) -> DataFrame:
    """Return `<column>, count, total` for frequent values, with approximate counts.

    Includes every value found in at least a `min_support` fraction of rows, and none found in
    less than half that fraction.

    Each partition builds a frequent-items sketch. Sketches are merged in groups so that no task
    reads them all, and the group estimates are summed. With `m` counters, a group's error is below
    `7 / m` of its rows, even for omitted values. `m` is sized to keep this under `min_support / 4`.
    """
    num_counters = ceil(28 / min_support)
    sketches = materialize(
        df.selectExpr(
            column, f"spark_partition_id() div {sketches_per_merge} AS _group"
        )
        .groupBy("_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k({column}, {num_counters}, {num_counters}) AS top"),
        )
    )
    estimates = (
        sketches.select(F.inline("top").alias(column, "count"))
        .groupBy(column)
        .agg(F.sum("count").alias("count"))
    )
    counts_with_total = cross_join_scalars(
        estimates, sketches.selectExpr("sum(rows) AS total")
    )
    return counts_with_total.filter(
        F.col("count") >= F.col("total") * (0.75 * min_support)
    )
