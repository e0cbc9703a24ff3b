"""Materialization of intermediate results so that they survive executor loss.

All data is written to the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cabinreel.runtime.files import resolve_hadoop_path
from cabinreel.runtime.session import is_local
from cabinreel.runtime.sizing import task_rows
from cabinreel.sources.buckets import BucketSpec

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FILES_PER_TASK = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cabinreel-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, so that consumers avoid recomputation and see the same values."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and immediately clean up its upstream shuffle files.

    Spark otherwise keeps them until driver garbage collection, so they build up across iterations.
    """
    checkpointed = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def written_copy(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read it back. Intended for tables as large as the ratings.

    A write has more startup overhead than a checkpoint, but the data is smaller, faster to read
    and supports column pruning. The optimizer also sees the actual size, whereas a checkpoint
    propagates an estimate that every join in a loop multiplies.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


def write_scratch(rows: DataFrame, *partition_by: str) -> str:
    """Write `rows` to a new scratch directory, deleted on application exit, and return its path."""
    path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.partitionBy(*partition_by).parquet(path)
    _register_cleanup(rows.sparkSession, path)
    return path


def copy_to_small_files(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as small Parquet files, for data that fans out before a wide shuffle.

    A task sorts all of its shuffle output. It reads at most a few dozen files, so small files
    bound its input regardless of the compression ratio.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.option("maxRecordsPerFile", task_rows(spark) // _FILES_PER_TASK).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(_register_cleanup(spark, path))


def bucketed_copy(rows: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
    """Materialize `rows` as bucketed Parquet, to group or join on its keys without a shuffle."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    bucket_spec.write(rows, path, {})
    return bucket_spec.read(spark, _register_cleanup(spark, path), rows.schema.toDDL())


def _register_cleanup(spark: SparkSession, path: str) -> str:
    """Mark a newly written scratch directory for deletion on exit and return its qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
