"""Named output tables that are fully replaced on each write."""

import warnings
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabinreel.runtime.concurrency import run_together
from cabinreel.runtime.files import resolve_hadoop_path
from cabinreel.runtime.lineage import new_scratch_path
from cabinreel.sources.versions import VersionedFolder


class Warehouse:
    """Manages the tables under an output directory, by default a new one in the shared directory.

    `edition` identifies the input that the tables are built from. A table already committed for
    that edition is reused rather than rewritten, which lets an interrupted job resume.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, edition: str | None = None
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self._edition = edition
        self._own_writes: dict[tuple[str, int], str] = {}

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as the table's current version and return the stored data."""
        table_dir = self._folder(name)
        committed = table_dir.finished() if self._edition else []
        if committed and committed[-1].label == self._edition:
            version = committed[-1]
        else:
            version = table_dir.add(df, self._edition or "full")
            self._own_writes[name, version.number] = version.path
        return self.spark.read.schema(df.schema).parquet(version.path)

    def publish_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish independent tables concurrently, each as `<layer>/<name>`."""
        writes = [
            partial(self.publish, f"{layer}/{name}", df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_together(self.spark, writes)))

    def has(self, name: str) -> bool:
        """Return whether the table exists and, if an edition is set, was built from it."""
        committed = self._folder(name).finished()
        return bool(committed) and self._edition in (None, committed[-1].label)

    def withdraw_history(self, name: str) -> None:
        """Expire all versions of a table older than the current one, including uncommitted ones.

        Only versions written by this instance are deleted. It does not own the others, so they
        are reported in a warning and listed by `awaiting_deletion` until they are removed.
        """
        for version in self._folder(name).outdated():
            if owned_path := self._own_writes.get((name, version.number)):
                fs, hadoop_path = resolve_hadoop_path(self.spark, owned_path)
                fs.delete(hadoop_path, True)
        if remaining := self.awaiting_deletion(name):
            warnings.warn(
                f"delete these outdated versions of {name}: {remaining}", stacklevel=2
            )

    def awaiting_deletion(self, name: str) -> list[str]:
        """Return the paths of the table's outdated versions, which readers no longer use."""
        return [version.path for version in self._folder(name).outdated()]

    def location(self, name: str) -> str:
        """Return the plain Parquet directory that holds the table's current version."""
        committed = self._folder(name).finished()
        if not committed:
            raise FileNotFoundError(f"{self.root} holds no finished table {name}")
        return committed[-1].path

    def read(self, name: str) -> DataFrame:
        """Read the table's current version."""
        return self.spark.read.parquet(self.location(name))

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")
