"""Versioned table storage, with one numbered Parquet directory per write.

A write never modifies earlier versions, and is committed only once Spark adds its `_SUCCESS` marker.
Readers therefore never see a partial write, a failed job leaves the last good version in place, and
nothing has to be deleted. Only one writer per table is supported at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabinreel.runtime.files import glob_paths
from cabinreel.sources.buckets import BucketSpec

_SUCCESS_MARKER = "/_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_PATTERN = re.compile(r"/v(\d+)-([^/]+)$")


class Version(NamedTuple):
    """A single write to a table. `number` orders versions and `label` describes the contents."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """Lists and adds the versions under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def finished(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._list(_SUCCESS_MARKER)

    def outdated(self) -> list[Version]:
        """Return all versions, committed or not, older than the latest committed one."""
        latest = max((version.number for version in self.finished()), default=0)
        return [version for version in self._list("") if version.number < latest]

    def add(
        self, df: DataFrame, label: str, layout: BucketSpec | Sequence[str] = ()
    ) -> Version:
        """Write `df` as a new version, numbered above all others, including uncommitted ones.

        `layout` is either a bucket spec or a sequence of partition columns.
        """
        number = max((version.number for version in self._list("")), default=0) + 1
        path = f"{self.path}/v{number:06d}-{label}"
        if isinstance(layout, BucketSpec):
            layout.write(df, path, _SUCCESS_MARKER_OPTIONS)
        else:
            df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(*layout).parquet(
                path
            )
        return Version(number, label, path)

    def _list(self, suffix: str) -> list[Version]:
        paths = glob_paths(self._spark, f"{self.path}/v*{suffix}")
        matches = (_VERSION_PATTERN.search(path.removesuffix(suffix)) for path in paths)
        return sorted(
            Version(int(match[1]), match[2], match.string) for match in matches if match
        )
