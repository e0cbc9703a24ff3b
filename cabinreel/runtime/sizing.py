"""Partition sizing by row count, which keeps task size bounded as the data grows.

Adaptive query execution only coalesces partitions, and does so by compressed size, which is a poor
estimate of the memory needed to sort or aggregate narrow rows.
"""

from math import ceil

from pyspark.sql import SparkSession

# Config key for the target number of rows that one task sorts or aggregates.
TASK_ROWS_SETTING = "spark.cabinreel.taskRows"
DEFAULT_TASK_ROWS = 500_000


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows that one task sorts or aggregates."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count sufficient for `n_rows` and for the cores a shuffle would use."""
    limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(spark.sparkContext.defaultParallelism, limit),
        ceil(n_rows / task_rows(spark)),
    )
