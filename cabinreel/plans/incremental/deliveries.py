"""Split an initial load and its updates into numbered batches, and detect late-arriving rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.runtime.files import glob_paths
from cabinreel.runtime.lineage import materialize, write_scratch
from cabinreel.sources.versions import VersionedFolder

INITIAL_BATCH_NO = 0


def filter_pending_updates(updates: DataFrame, last_applied: int | None) -> DataFrame:
    """Return the rows of batches that have not been applied yet."""
    return updates.filter(F.col("batch_no") > (last_applied or INITIAL_BATCH_NO))


def split_by_batch(df: DataFrame) -> dict[int, DataFrame]:
    """Return one DataFrame per `batch_no`, in batch order.

    The input is computed once and written partitioned by batch. Spark then knows each batch's
    size and can join a small one to a stored table without shuffling that table.
    """
    spark = df.sparkSession
    rebalanced = df.withColumn("delivery", F.col("batch_no")).hint(
        "rebalance", "delivery"
    )
    scratch_dir = write_scratch(rebalanced, "delivery")
    paths = {
        int(path.rpartition("=")[2]): path
        for path in glob_paths(spark, f"{scratch_dir}/*=*")
    }
    return {
        batch: spark.read.schema(df.schema).parquet(paths[batch])
        for batch in sorted(paths)
    }


def get_pending_batches(
    initial_load: DataFrame, updates: DataFrame, last_applied: int | None
) -> dict[int, DataFrame]:
    """Return the batches after `last_applied` in order, starting at the initial load if None."""
    initial_batch = {INITIAL_BATCH_NO: initial_load} if last_applied is None else {}
    return initial_batch | split_by_batch(filter_pending_updates(updates, last_applied))


class BatchDigests:
    """Per-batch digests of a table's input, used to detect late-arriving rows.

    A run can start while a batch's files are still landing. The remaining rows would then be
    skipped permanently, so an applied batch must be rechecked whenever its digest changes.
    The initial load is tracked by row count only, which Parquet provides without a scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def verify(
        self,
        initial_load: DataFrame,
        updates: DataFrame,
        last_applied: int | None,
        has_unapplied_changes: Callable[[DataFrame, int], bool],
    ) -> None:
        """Raise `LateRowsError` if an applied batch has unapplied changes; else save the digests."""
        digests = (
            updates.groupBy("batch_no")
            .agg(
                F.count("*"), F.sum(F.xxhash64(*updates.columns).cast("decimal(38, 0)"))
            )
            .union(initial_load.selectExpr(str(INITIAL_BATCH_NO), "count(*)", "0"))
            .toDF("batch_no", "row_count", "digest")
        )
        committed_versions = self._folder.finished()
        if last_applied is not None:
            digests = changed_digests = materialize(digests)
            if committed_versions:
                changed_digests = digests.subtract(
                    self._spark.read.parquet(committed_versions[-1].path)
                )
            changed_batches = sorted(row.batch_no for row in changed_digests.collect())
            if not changed_batches:
                return
            for batch_no in (
                batch_no for batch_no in changed_batches if batch_no <= last_applied
            ):
                batch_df = updates.filter(F.col("batch_no") == batch_no).drop(
                    "batch_no"
                )
                if has_unapplied_changes(
                    initial_load if batch_no == INITIAL_BATCH_NO else batch_df, batch_no
                ):
                    raise LateRowsError(batch_no)
        self._folder.add(digests.coalesce(1), "receipts")


class LateRowsError(ValueError):
    """Raised when rows arrive for a batch that has already been processed."""

    def __init__(self, batch_no: int):
        super().__init__(
            f"part of delivery {batch_no} came after its turn;"
            " give those rows a new batch_no, or rebuild the table"
        )
