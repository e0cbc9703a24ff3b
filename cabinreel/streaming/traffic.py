"""Rating traffic by day and by genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabinreel.functions.genres import distinct_genres
from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import epoch_to_timestamp, utc_date
from cabinreel.plans.anomalies.detectors import Z_SCORE_THRESHOLD, flag_z_score_outliers
from cabinreel.sources.keyed_tables import CounterTable, UpsertTable
from cabinreel.sources.tables import read_table
from cabinreel.streaming.base import (
    StreamJob,
    deduplicate_stream,
    stream_table,
    upsert_into,
)


class DailyTraffic(StreamJob):
    """Counts distinct rating events per UTC day.

    Z-scores are computed on read because each new event changes all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        z_limit: float = Z_SCORE_THRESHOLD,
    ):
        super().__init__(spark, output_dir)
        self._z_limit = z_limit
        schema = "date date, event_count bigint"
        self._days = UpsertTable(spark, f"{self.root}/daily_events", schema, ["date"])

    def writer(self, events: DataFrame) -> DataStreamWriter:
        daily_counts = (
            deduplicate_stream(events.filter(all_not_null("rating", "epoch_s")))
            .groupBy(utc_date(epoch_to_timestamp()).alias("date"))
            .agg(F.count("*").alias("event_count"))
        )
        return upsert_into(self._days, daily_counts)

    def result(self) -> DataFrame:
        return flag_z_score_outliers(self._days.read(), "event_count", self._z_limit)


class GenreTraffic(StreamJob):
    """Maintains rating count and mean per genre over sliding windows of `days` whole UTC days.

    Each micro-batch is pre-aggregated by movie and day before the join to movies, then by genre
    and day before it is exploded into windows. This avoids per-rating fan-out and hot keys in
    both steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        movies: DataFrame,
        output_dir: str | None = None,
        days: int = 7,
    ):
        super().__init__(spark, output_dir)
        self._movies = movies
        self._days = days
        schema = "start_date date, genre string, rating_count bigint, stars double"
        keys = ["start_date", "genre"]
        self._spans = CounterTable(spark, f"{self.root}/genre_spans", schema, keys)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return events.filter(
            all_not_null("rating", "epoch_s")
        ).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        window_totals = self._spans.read()
        return window_totals.withColumn(
            "avg_rating", F.expr("stars / rating_count")
        ).drop("stars")

    def _add(self, events: DataFrame, batch_id: int) -> None:
        sums = [
            F.sum("rating_count").alias("rating_count"),
            F.sum("stars").alias("stars"),
        ]
        window_starts = F.sequence(F.date_sub("date", self._days - 1), "date")
        increments = (
            events.groupBy("movie_id", utc_date(epoch_to_timestamp()).alias("date"))
            .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("stars"))
            .join(self._movies, "movie_id")
            .withColumn("genre", F.explode(distinct_genres()))
            .groupBy("date", "genre")
            .agg(*sums)
            .withColumn("start_date", F.explode(window_starts))
            .groupBy("start_date", "genre")
            .agg(*sums)
        )
        self._spans.commit(increments, batch_id)


def stream_daily_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed rating events, count them per day and flag the days that spike."""
    return DailyTraffic(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "ratings")
    )


def stream_genre_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed rating updates per genre over a sliding seven-day window."""
    job = GenreTraffic(spark, read_table(spark, data_dir, "movies"), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "rating_updates"))
