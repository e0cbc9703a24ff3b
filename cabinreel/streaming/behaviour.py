"""Streaming jobs for user behaviour: sessionization, burst alerts and tag-to-rating joins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import epoch_to_timestamp
from cabinreel.runtime.lineage import written_copy
from cabinreel.sources.keyed_tables import AppendTable, KeyedAppendTable, UpsertTable
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.streaming.base import (
    StreamJob,
    deduplicate_stream,
    stream_table,
    upsert_into,
)


class RatingSessions(StreamJob):
    """Groups each user's events into sessions, split at inactivity gaps longer than `gap_s`.

    Without a watermark, Spark's session windows would emit every session in every micro-batch.
    This job instead merges each batch with the adjacent stored sessions and upserts only those
    that change. Sessions are keyed by user and start time. A session that is merged into an
    earlier one is tombstoned with an `event_count` of 0.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, gap_s: int = 1800
    ):
        super().__init__(spark, output_dir)
        self._gap_s = gap_s
        schema = """
            user_id bigint, start_s bigint, end_s bigint,
            event_count bigint, rating_count bigint, stars double
        """
        path = f"{self.root}/sessions"
        keys = ["user_id", "start_s"]
        self.sessions = UpsertTable(spark, path, schema, keys, found_by=["user_id"])

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return events.filter(all_not_null("epoch_s")).writeStream.foreachBatch(
            self._extend
        )

    def result(self) -> DataFrame:
        sessions = self.sessions.read().filter("event_count > 0")
        return sessions.select(
            "user_id",
            epoch_to_timestamp("start_s").alias("started_at"),
            epoch_to_timestamp("end_s").alias("ended_at"),
            "event_count",
            F.try_divide("stars", "rating_count").alias("avg_rating"),
        )

    def _extend(self, events: DataFrame, batch_id: int) -> None:
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits the window to one row per bucket, regardless of the user's event rate.
        bucket = F.floor(F.col("epoch_s") / (self._gap_s + 1)).alias("slot")
        partial_sessions = events.groupBy("user_id", bucket).agg(
            F.min("epoch_s").alias("start_s"),
            F.max("epoch_s").alias("end_s"),
            F.count("*").alias("event_count"),
            F.count("rating").alias("rating_count"),
            F.sum("rating").alias("stars"),
        )
        bounds = events.groupBy("user_id").agg(
            (F.min("epoch_s") - self._gap_s).alias("since_s"),
            (F.max("epoch_s") + self._gap_s).alias("until_s"),
        )
        adjacent = self.sessions.read_keys(
            bounds, where="end_s >= since_s AND start_s <= until_s"
        )
        stored = adjacent.filter("event_count > 0").withColumn(
            "was", F.struct("start_s", "end_s")
        )
        combined = partial_sessions.drop("slot").unionByName(
            stored, allowMissingColumns=True
        )
        self.sessions.commit(self._join_up(combined), batch_id)

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions, returning changed sessions and tombstones for superseded ones."""
        superseded = "filter(replaced, old -> old.start_s > start_s)"
        tombstone = "struct(old.start_s, old.end_s, 0L AS event_count, 0L AS rating_count, 0D AS stars)"
        session = "struct(start_s, end_s, event_count, rating_count, stars)"
        changes = (
            f"array_append(transform({superseded}, old -> {tombstone}), {session})"
        )
        user_window = Window.partitionBy("user_id").orderBy("start_s")
        prev_end = F.max("end_s").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "follows_pause", F.col("start_s") - prev_end > self._gap_s
            )
            .withColumn("session_no", F.count_if("follows_pause").over(user_window))
            .groupBy("user_id", "session_no")
            .agg(
                F.min("start_s").alias("start_s"),
                F.max("end_s").alias("end_s"),
                *(
                    F.sum(name).alias(name)
                    for name in ("event_count", "rating_count", "stars")
                ),
                F.collect_list("was").alias("replaced"),
                F.bool_or(F.isnull("was")).alias("is_changed"),
            )
            .filter("is_changed")
            .selectExpr("user_id", f"inline({changes})")
        )


class BurstAlerts(StreamJob):
    """Emits one alert per user and clock minute with at least `min_movies` distinct movies."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, min_movies: int = 10
    ):
        super().__init__(spark, output_dir)
        self._min_movies = min_movies
        schema = "user_id bigint, minute_start timestamp, movie_count bigint"
        keys = ["user_id", "minute_start"]
        self._alerts = UpsertTable(spark, f"{self.root}/burst_alerts", schema, keys)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        # Nearly every event is shuffled twice, and a minute number compresses better than a
        # timestamp. Out-of-range minutes have a null start and are counted as one group.
        minute_events = events.filter(all_not_null("epoch_s")).selectExpr(
            *RATING_KEY, "(epoch_s - pmod(epoch_s, 60)) div 60 AS minute_no"
        )
        start = epoch_to_timestamp("minute_no * 60")
        alerts = (
            deduplicate_stream(minute_events)
            .groupBy(
                F.when(start.isNotNull(), F.col("minute_no")).alias("minute_no"),
                "user_id",
            )
            .agg(F.count("*").alias("movie_count"))
            .filter(F.col("movie_count") >= self._min_movies)
            .select("user_id", start.alias("minute_start"), "movie_count")
        )
        return upsert_into(self._alerts, alerts)

    def result(self) -> DataFrame:
        return self._alerts.read()


class TagRatingJoin(StreamJob):
    """Joins a tag stream to a rating stream, matching events at most `tolerance_s` apart.

    Distinct events are stored in one table keyed by user, movie and time bucket. A single lookup
    both deduplicates a micro-batch and finds the earlier events it can match. Each event is
    compared only with events that share a bucket, and no state store is needed.
    """

    _CELL = (*RATING_KEY, "span")
    _EVENTS = """
        user_id bigint, movie_id bigint, span bigint, epoch_s bigint, tag string, rating double
    """
    _MATCHES = """
        user_id bigint, movie_id bigint, tag string, tagged_at timestamp,
        rating double, rated_at timestamp
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, tolerance_s: int = 600
    ):
        super().__init__(spark, output_dir)
        self._reach_s = tolerance_s
        self._events = KeyedAppendTable(
            spark, f"{self.root}/events", self._EVENTS, self._CELL
        )
        self._matches = AppendTable(spark, f"{self.root}/matches", self._MATCHES)

    def writer(self, tags: DataFrame, events: DataFrame) -> DataStreamWriter:
        tolerance_s = self._reach_s
        bucket_width = 4 * self._reach_s + 1
        first, last = (
            f"floor((epoch_s {sign} {tolerance_s}) / {bucket_width})" for sign in "-+"
        )
        tag_events = tags.filter(all_not_null("tag", "epoch_s")).selectExpr(
            *RATING_KEY, f"explode(sequence({first}, {last})) AS span", "epoch_s", "tag"
        )
        rating_events = events.filter(all_not_null("rating", "epoch_s")).selectExpr(
            *RATING_KEY, f"floor(epoch_s / {bucket_width}) AS span", "epoch_s", "rating"
        )
        combined = tag_events.unionByName(rating_events, allowMissingColumns=True)
        return combined.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._matches.has_batch(batch_id):
            return
        lookup_keys = batch_df.select(*self._CELL).distinct()
        stored = written_copy(self._events.read_keys(lookup_keys, as_of=batch_id - 1))
        self._events.commit(batch_df.distinct().subtract(stored), batch_id)
        new_events = self._events.read_batches(batch_id, batch_id)
        events = new_events.selectExpr("*", "true AS is_new").union(
            stored.selectExpr("*", "false")
        )
        tag_events, rating_events = (
            events.filter(all_not_null(value_col)).select(
                *self._CELL,
                value_col,
                epoch_to_timestamp().alias(time_col),
                F.col("is_new").alias(f"is_new_{value_col}"),
            )
            for value_col, time_col in (("tag", "tagged_at"), ("rating", "rated_at"))
        )
        matches = (
            tag_events.join(rating_events, list(self._CELL))
            .filter("is_new_tag OR is_new_rating")
            .filter(
                f"abs(unix_seconds(tagged_at) - unix_seconds(rated_at)) <= {self._reach_s}"
            )
        )
        self._matches.commit(
            matches.select(*RATING_KEY, "tag", "tagged_at", "rating", "rated_at"),
            batch_id,
        )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize streamed ratings. Session length and event rate help distinguish bots."""
    return RatingSessions(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "ratings")
    )


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on accounts that rate ten or more movies within one clock minute."""
    return BurstAlerts(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "ratings")
    )


def stream_tag_rating_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each streamed tag to ratings with the same user and movie within ten minutes."""
    tags, events = (
        stream_table(spark, data_dir, table) for table in ("tags", "ratings")
    )
    return TagRatingJoin(spark, output_dir).catch_up(tags, events)
