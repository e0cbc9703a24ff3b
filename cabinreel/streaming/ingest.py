"""Streaming rating ingestion: CSV loading into bronze and routing of late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabinreel.functions.times import SECONDS_PER_DAY
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.csv_files import FILE_OPTIONS, is_incomplete, parse_lines
from cabinreel.sources.keyed_tables import AppendTable
from cabinreel.sources.schemas import get_schema_ddl
from cabinreel.streaming.base import BYTES_PER_TRIGGER, StreamJob, stream_table

DEFAULT_FILE_ID_PATTERN = r"([0-9]+)\.csv[^/]*$"

_ROUTES = ("on_time", "late", "untimed")
_ROUTE_EXPR = (
    "if(epoch_s IS NULL, 'untimed', if(epoch_s < cutoff_epoch_s, 'late', 'on_time'))"
)


def stream_rating_files(
    spark: SparkSession, input_dir: str, file_id_pattern: str = DEFAULT_FILE_ID_PATTERN
) -> DataFrame:
    """Stream typed ratings from the CSV files that arrive in `input_dir`.

    Each row includes its `source_file` path and a numeric `file_id`, extracted from that path by
    the pattern's first capture group. `file_id` is null if there is no match.
    """
    reader = spark.readStream.options(
        **FILE_OPTIONS, maxBytesPerTrigger=BYTES_PER_TRIGGER
    )
    ratings = parse_lines(
        reader.text(input_dir), "ratings", source_file=F.col("_metadata.file_path")
    )
    file_id = F.regexp_extract("source_file", file_id_pattern, 1).try_cast("bigint")
    return ratings.withColumn("file_id", file_id)


class CsvIngest(StreamJob):
    """Appends `stream_rating_files` output to a bronze table through the exactly-once file sink."""

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return ratings.writeStream.format("parquet").option(
            "path", f"{self.root}/ratings"
        )

    def bronze(self) -> DataFrame:
        """Read the bronze ratings table."""
        schema = f"{get_schema_ddl('ratings')}, source_file string, file_id bigint"
        return self.spark.read.schema(schema).parquet(f"{self.root}/ratings")

    def result(self) -> DataFrame:
        """Return ingestion statistics for each source file with at least one stored row."""
        return (
            self.bronze()
            .groupBy("source_file", "file_id")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_incomplete("ratings")).alias("incomplete_rows"),
                F.max("epoch_s").alias("max_epoch_s"),
            )
        )


class MaxEventTimes(StreamJob):
    """Records the maximum event time per delivery and micro-batch, reading only two columns."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "batch_no int, newest_epoch_s bigint"
        self._table = AppendTable(spark, f"{self.root}/times", schema)

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.select("batch_no", "epoch_s").writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table.commit(
                _get_max_event_times(batch_df), batch_id
            )
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _get_max_event_times(updates: DataFrame) -> DataFrame:
    return updates.groupBy("batch_no").agg(F.max("epoch_s").alias("newest_epoch_s"))


class LateRatingRouter(StreamJob):
    """Routes late and null-timestamp ratings to a side table and logs statistics per delivery.

    A row is late if it is more than `grace_s` behind the maximum event time of earlier deliveries.
    The cutoff acts like a watermark, but advances by `batch_no` and retains late rows. A
    micro-batch may contain several deliveries or part of one. The query fails if new rows would
    change a cutoff that has already been applied.

    Both tables are written in one pass, as the partitions `part=on_time` and `part=set_aside`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        grace_s: int = 7 * SECONDS_PER_DAY,
    ):
        super().__init__(spark, output_dir)
        self._grace_s = grace_s
        routed_schema = (
            f"{get_schema_ddl('rating_updates')}, cutoff_epoch_s bigint, route string"
        )
        partition_expr = "if(route = 'on_time', route, 'set_aside')"
        self._routed = AppendTable(
            spark, f"{self.root}/routed", routed_schema, filed_by=partition_expr
        )
        counts_ddl = ", ".join(f"{route}_rows bigint" for route in _ROUTES)
        ledger_schema = (
            f"batch_no int, cutoff_epoch_s bigint, {counts_ddl}, newest_epoch_s bigint"
        )
        self._ledger = AppendTable(spark, f"{self.root}/deliveries", ledger_schema)
        self._look_ahead = MaxEventTimes(spark, f"{self.root}/look_ahead")

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.writeStream.foreachBatch(self._route)

    def catch_up(self, updates: DataFrame) -> DataFrame:
        """Scan the backlog's event times before routing it, as its files may be out of order."""
        self._look_ahead.catch_up(updates)
        return super().catch_up(updates)

    def on_time(self) -> DataFrame:
        """Return the rows that arrived on time."""
        return (
            self._routed.read()
            .filter("route = 'on_time'")
            .drop("cutoff_epoch_s", "route")
        )

    def set_aside(self) -> DataFrame:
        """Return the side table's rows with their `route`, either `late` or `untimed`."""
        return self._routed.read().filter("route <> 'on_time'").drop("cutoff_epoch_s")

    def result(self) -> DataFrame:
        """Return each delivery's cutoff and its row count per route."""
        sums = (F.sum(f"{route}_rows").alias(f"{route}_rows") for route in _ROUTES)
        return self._ledger.read().groupBy("batch_no", "cutoff_epoch_s").agg(*sums)

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._routed.has_batch(batch_id):
            # The cutoffs are small enough to broadcast: one row per delivery.
            with_cutoffs = batch_df.join(
                F.broadcast(self._cutoffs(batch_df)), "batch_no"
            )
            self._routed.commit(
                with_cutoffs.withColumn("route", F.expr(_ROUTE_EXPR)), batch_id
            )
        counts = (
            F.count_if(F.col("route") == route).alias(f"{route}_rows")
            for route in _ROUTES
        )
        by_delivery = self._routed.read_batches(batch_id, batch_id).groupBy(
            "batch_no", "cutoff_epoch_s"
        )
        self._ledger.commit(
            by_delivery.agg(*counts, F.max("epoch_s").alias("newest_epoch_s")), batch_id
        )

    def _cutoffs(self, batch_df: DataFrame) -> DataFrame:
        """Compute every known delivery's cutoff. The windows process one row per delivery."""
        applied_cutoffs = self._ledger.read().selectExpr(
            "batch_no", "newest_epoch_s", "struct(cutoff_epoch_s) AS applied"
        )
        preceding_window = Window.orderBy("batch_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        deliveries = (
            _get_max_event_times(batch_df)
            .union(self._look_ahead.result())
            .unionByName(applied_cutoffs, allowMissingColumns=True)
            .groupBy("batch_no")
            .agg(
                F.max("newest_epoch_s").alias("newest"),
                F.max("applied").alias("applied"),
            )
            .withColumn(
                "cutoff", F.max("newest").over(preceding_window) - self._grace_s
            )
            .withColumn("set_by", F.max_by("batch_no", "newest").over(preceding_window))
        )
        has_changed = F.expr(
            "applied IS NOT NULL AND applied.cutoff_epoch_s IS DISTINCT FROM cutoff"
        )
        order_error = F.raise_error(
            F.format_string("delivery %d came after a later one", "set_by")
        )
        cutoff = (
            F.when(has_changed, order_error)
            .otherwise(F.col("cutoff"))
            .alias("cutoff_epoch_s")
        )
        return materialize(deliveries.select("batch_no", cutoff))


def stream_late_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine ratings over a week late or missing a timestamp, and report on each delivery."""
    updates = stream_table(spark, data_dir, "rating_updates")
    return LateRatingRouter(spark, output_dir).catch_up(updates)
