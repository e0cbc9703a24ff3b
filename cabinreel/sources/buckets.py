"""Parquet directories that are bucketed and sorted by key, so that joins do not shuffle them.

Spark keeps bucketing metadata only in its catalog. A directory is registered as an external table
just while it is written or opened. Dropping the table removes the entry and leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.runtime.files import resolve_hadoop_path

_BUCKET_IN_FILE_NAME = r"_([0-9]+)\.c[0-9]+"


class BucketSpec(NamedTuple):
    """The bucketing layout of a directory: `number` files, hash-partitioned by `keys`."""

    number: int
    keys: Sequence[str]

    def write(self, df: DataFrame, path: str, options: Mapping[str, str]) -> None:
        """Write one sorted file per bucket to a new directory."""
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        writer = df.repartition(self.number, *self.keys).write.format("parquet")
        writer = writer.options(
            **options, path=fs.makeQualified(hadoop_path).toString()
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.bucketBy(self.number, *self.keys).sortBy(*self.keys).saveAsTable(
                name
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a directory as a bucketed table, so that the optimizer can use its layout."""
        keys = f"({', '.join(self.keys)})"
        layout = f"USING parquet CLUSTERED BY {keys} SORTED BY {keys} INTO {self.number} BUCKETS"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) {layout} LOCATION '{escaped_path}'"
            )
            return spark.table(name)

    def holding(self, df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Prune `df`, as returned by `read`, to the bucket files that may contain `lookup_keys`."""
        bucket_id = F.pmod(F.hash(*self.keys), self.number)
        required_buckets = lookup_keys.select(F.collect_set(bucket_id)).first()[0]
        if len(required_buckets) == self.number:
            return df
        file_bucket_id = F.regexp_extract(
            "_metadata.file_name", _BUCKET_IN_FILE_NAME, 1
        )
        return df.filter(file_bucket_id.cast("int").isin(required_buckets))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.cabinreel_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
