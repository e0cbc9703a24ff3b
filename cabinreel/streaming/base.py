"""Shared streaming utilities: sources, query lifecycle and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabinreel.runtime.lineage import new_scratch_path
from cabinreel.runtime.session import is_local
from cabinreel.sources.keyed_tables import UpsertTable
from cabinreel.sources.schemas import get_schema_ddl

BYTES_PER_TRIGGER = 64 * 2**30

# State outgrows the heap, so use RocksDB. Changelog checkpointing uploads only each batch's
# changes, and disabling row count tracking avoids a key lookup before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_bytes: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` as a file stream, in micro-batches of `max_bytes`."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxBytesPerTrigger", max_bytes
    )
    # Spark can stream a single file only if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, however far apart they arrive.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the
    shuffle toward one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def upsert_into(table: UpsertTable, aggregates: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.has_batch(batch_no):
            # A replayed batch is already committed, but must still run to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_df, batch_no)

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables in `output_dir`. Reuse the path to resume."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = output_dir or new_scratch_path(spark, "output")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input streams into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results committed so far. Safe to read while the query is running."""

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(self.writer(*streams).trigger(availableNow=True)).awaitTermination()
        return self.result()

    def follow(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process new data at the trigger interval `every` until the returned query is stopped."""
        return self._start(self.writer(*streams).trigger(processingTime=every))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        defaults = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Each partition opens its own state stores, and AQE cannot coalesce these partitions.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        with _QUERY_START_LOCK, _temporary_conf_defaults(self.spark, defaults):
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset config keys. A query copies the config on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
