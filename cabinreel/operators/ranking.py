"""Ranking operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinreel.runtime.lineage import materialize

SortOrder = Sequence[Column | str]


def top_rows(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. The limit precedes the unpartitioned window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Filtering on a literal lets Spark limit each group to `n` rows in every map task, which shrinks
    hot groups before the shuffle. This optimization applies for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a global 0-based row number using a range-partitioned sort and per-partition offsets."""
    partitioned = materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .selectExpr(
            "_part", "sum(size) OVER (ORDER BY _part) - size - first_id AS _shift"
        )
    )
    # Safe to broadcast: there is only one offset per partition.
    with_offsets = partitioned.join(F.broadcast(offsets), "_part")
    return with_offsets.select(*df.columns, F.expr("_id + _shift").alias(output_col))


def with_running_total(
    df: DataFrame, key: str, order_by: str, value_col: str
) -> DataFrame:
    """Add the cumulative sum (`up_to_here`) and `total` of `value_col` for each non-null `key`.

    Rows that tie on `order_by` get the same cumulative sum. Range partitioning splits large
    groups, so only their per-partition subtotals are combined in a single task.
    """
    repartitioned = df.repartitionByRange(key, order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("_part", F.spark_partition_id())
    )
    key_window = Window.partitionBy(key)
    subtotals = (
        with_partition_id.groupBy(key, "_part")
        .agg(F.sum(value_col).alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(key_window.orderBy("_part")) - F.col("_size")
        )
        .withColumn("total", F.sum("_size").over(key_window))
    )
    partition_cumsum = F.sum(value_col).over(
        Window.partitionBy(key, "_part").orderBy(order_by)
    )
    return with_partition_id.join(subtotals, [key, "_part"]).select(
        *df.columns, (F.col("_before") + partition_cumsum).alias("up_to_here"), "total"
    )
