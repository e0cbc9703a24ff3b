"""Merge-on-read tables that are updated incrementally by numbered batches.

Parquet files are immutable, and a batch of random keys would touch nearly all of them. Each batch
therefore writes only its own rows, readers merge those with the latest snapshot, and periodic
compaction writes a new snapshot. Already committed batches are ignored, so retries are idempotent.

Snapshots and the first batch are bucketed by key. A lookup therefore shuffles only the requested
keys and the few batches since the snapshot, however long the history is.
"""

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.runtime.files import size_in_bytes
from cabinreel.sources.buckets import BucketSpec
from cabinreel.sources.versions import Version, VersionedFolder

_SNAPSHOT = "snapshot"
_BATCH = "batch"
_BUCKETED = "-buckets-"
# Below this size, scanning the whole snapshot is faster than computing which buckets to prune.
_DATA_SKIPPING_THRESHOLD_BYTES = 16 * 2**20


def _parse_batch_no(version: Version) -> int:
    return int(version.label.split("-")[1])


class KeyedTable(ABC):
    """Base class for keyed tables. Subclasses define how rows with the same key are merged.

    `found_by` lists the lookup columns, which are `keys` (the default) or a subset of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_snapshot: int = 16,
        found_by: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._stored_schema = f"{schema}, _batch bigint"
        self._keys = list(keys)
        self._found_by = list(found_by or keys)
        self._batches_per_snapshot = batches_per_snapshot
        self._opened: dict[str, DataFrame] = {}

    def batches(self) -> set[int]:
        """Return the committed batch numbers."""
        return set(map(_parse_batch_no, self._folder.finished()))

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        return max(self.batches(), default=None)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        latest = self.last_batch()
        return latest is not None and batch_no <= latest

    def commit(self, df: DataFrame, batch_no: int) -> None:
        """Commit one batch atomically."""
        versions = self._live_versions()
        if versions and batch_no <= _parse_batch_no(versions[-1]):
            return
        if len(versions) > self._batches_per_snapshot:
            self._write(
                self.read(), _SNAPSHOT, _parse_batch_no(versions[-1]), is_base=True
            )
        self._write(df, _BATCH, batch_no, is_base=not versions)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        versions = self._live_versions()
        df = self._overlay(versions) if len(versions) > 1 else self._scan(versions)
        return df.drop("_batch")

    def read_keys(
        self, lookup_keys: DataFrame, as_of: int | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the rows matching `lookup_keys` on `found_by`, optionally as of batch `as_of`.

        The `where` predicate can compare them with other columns of `lookup_keys`. If it is true
        for a row, it must also be true for every row that supersedes it.
        """
        versions = self._live_versions(as_of)
        sources = [
            *(self._base(v, lookup_keys) for v in versions[:1]),
            self._scan(versions[1:]),
        ]
        renamed_keys = lookup_keys.withColumnsRenamed(
            {name: f"_{name}" for name in self._found_by}
        )
        cond = F.expr(
            " AND ".join(f"{name} = _{name}" for name in self._found_by)
        ) & F.expr(where)
        matches = (df.join(renamed_keys, cond, "left_semi") for df in sources)
        return self._combine(reduce(DataFrame.union, matches)).drop("_batch")

    def read_batches(self, first: int, last: float = math.inf) -> DataFrame:
        """Read the rows written by batches `first` through `last`, inclusive."""
        versions = [
            version
            for version in self._folder.finished()
            if version.label.startswith(_BATCH)
            and first <= _parse_batch_no(version) <= last
        ]
        return self._scan(versions).drop("_batch")

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple versions into the current rows for each key."""

    def _overlay(self, versions: list[Version]) -> DataFrame:
        return self._combine(self._scan(versions))

    def _live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the base version (latest snapshot, else first batch) and all later versions."""
        committed = self._folder.finished()
        if as_of is not None:
            committed = [
                version for version in committed if _parse_batch_no(version) <= as_of
            ]
        snapshot_indices = [
            i for i, v in enumerate(committed) if v.label.startswith(_SNAPSHOT)
        ]
        return committed[max(snapshot_indices, default=0) :]

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return self._spark.createDataFrame([], self._stored_schema).limit(0)
        paths = [version.path for version in versions]
        reader = self._spark.read.schema(self._stored_schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _base(
        self, version: Version, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the base version, pruning its buckets by `lookup_keys` if it is large enough."""
        _, is_bucketed, n_buckets = version.label.partition(_BUCKETED)
        if not is_bucketed:
            return self._scan([version])
        bucket_spec = BucketSpec(int(n_buckets), self._found_by)
        df = self._opened.get(version.path)
        if df is None:
            df = bucket_spec.read(self._spark, version.path, self._stored_schema)
            self._opened = {version.path: df}
        if (
            lookup_keys is not None
            and size_in_bytes(self._spark, version.path)
            > _DATA_SKIPPING_THRESHOLD_BYTES
        ):
            return bucket_spec.holding(df, lookup_keys)
        return df

    def _write(self, df: DataFrame, kind: str, batch_no: int, is_base: bool) -> None:
        df = df.selectExpr("*", f"{batch_no}L AS _batch")
        label = f"{kind}-{batch_no}"
        if is_base:
            shuffle_partitions = self._spark.conf.get(
                "spark.sql.shuffle.partitions", None
            )
            n_buckets = int(
                shuffle_partitions or self._spark.sparkContext.defaultParallelism
            )
            self._folder.add(
                df,
                f"{label}{_BUCKETED}{n_buckets}",
                BucketSpec(n_buckets, self._found_by),
            )
        else:
            self._folder.add(df, label)


class UpsertTable(KeyedTable):
    """A table where a batch's rows for a key (one or more) replace all earlier rows for it."""

    def _combine(self, df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _overlay(self, versions: list[Version]) -> DataFrame:
        """Merge later batches into the base version, ranking only the changed rows."""
        changes = self._scan(versions[1:])
        unchanged = self._base(versions[0]).join(changes, self._keys, "left_anti")
        return self._combine(changes).unionByName(unchanged)


class CounterTable(KeyedTable):
    """A table of counters, where each batch adds one row of increments per key."""

    def _combine(self, df: DataFrame) -> DataFrame:
        counter_cols = [
            name for name in df.columns if name not in (*self._keys, "_batch")
        ]
        return df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )


class KeyedAppendTable(KeyedTable):
    """A table where a batch's rows for a key are appended to the existing ones."""

    def _combine(self, df: DataFrame) -> DataFrame:
        return df


class AppendTable(KeyedAppendTable):
    """An append-only table that is always read in full, so it needs no key or compaction.

    If `filed_by`, a SQL expression, is set, each batch is partitioned into `part=<value>`
    subdirectories.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, filed_by: str | None = None
    ):
        super().__init__(spark, path, schema, keys=(), batches_per_snapshot=sys.maxsize)
        self._parts = {"part": F.expr(filed_by)} if filed_by else {}

    def _write(self, df: DataFrame, kind: str, batch_no: int, is_base: bool) -> None:
        self._folder.add(
            df.withColumns(self._parts), f"{kind}-{batch_no}", list(self._parts)
        )
