"""Streaming jobs that maintain the latest ratings and the movie metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabinreel.functions.stars import GEMS, HiddenGemRule
from cabinreel.operators.latest import keep_latest
from cabinreel.plans.incremental.ratings import RatingStore, RatingCountStore
from cabinreel.plans.layers.silver import with_timestamp
from cabinreel.sources.keyed_tables import UpsertTable
from cabinreel.sources.schemas import RATING_KEY, RATING_VERSION_COLUMNS
from cabinreel.streaming.base import StreamJob, stream_table, upsert_into


class LatestRatings(StreamJob):
    """Aggregates the stream to the latest rating per user and movie, and upserts changed rows."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = "user_id bigint, movie_id bigint, rating double, ts timestamp, rows_seen bigint"
        self._table = UpsertTable(
            spark, f"{self.root}/latest_ratings", schema, RATING_KEY
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        latest = keep_latest(
            events, RATING_KEY, RATING_VERSION_COLUMNS, rows_seen=F.count("*")
        )
        return upsert_into(self._table, with_timestamp(latest))

    def result(self) -> DataFrame:
        return self._table.read()


class MovieMetrics(StreamJob):
    """Maintains rating count, mean and hidden-gem status per movie, retracting replaced ratings.

    A streaming aggregation does not expose the previous value, so each micro-batch is merged like
    an incremental delivery, and the resulting changes update the affected movies' rating counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        rule: HiddenGemRule = GEMS,
    ):
        super().__init__(spark, output_dir)
        self._rule = rule
        self._ratings = RatingStore(spark, self.root)
        self._tally = RatingCountStore(spark, self.root)
        schema = (
            "movie_id bigint, rating_count bigint, avg_rating double, is_gem boolean"
        )
        self._metrics = UpsertTable(
            spark, f"{self.root}/movie_metrics", schema, ["movie_id"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return events.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        self._ratings.merge(events, batch_id)
        self._tally.apply(self._ratings.changes_in(batch_id), batch_id)
        metrics = self._tally.metrics_of(self._tally.moved_in(batch_id))
        self._metrics.commit(metrics.withColumn("is_gem", self._rule.holds()), batch_id)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest rating per user and movie from the rating stream."""
    return LatestRatings(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "ratings")
    )


def stream_movie_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count, mean and hidden-gem status from the rating stream."""
    return MovieMetrics(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "ratings")
    )
