"""Incremental upserts to the current ratings table, with a per-batch change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.times import epoch_to_timestamp
from cabinreel.plans.incremental.deliveries import (
    INITIAL_BATCH_NO,
    BatchDigests,
    split_by_batch,
    filter_pending_updates,
)
from cabinreel.runtime.lineage import new_scratch_path
from cabinreel.sources.keyed_tables import CounterTable, UpsertTable
from cabinreel.sources.schemas import RATING_KEY, RATING_VERSION_COLUMNS
from cabinreel.sources.tables import read_table

_CHANGE_SCHEMA = """
    batch_no int, user_id bigint, movie_id bigint, change_type string,
    old_rating double, old_epoch_s bigint, new_rating double, new_epoch_s bigint
"""
_IS_CHANGE = "old IS NULL OR new > old"
_RATING_COUNTS_SCHEMA = "movie_id bigint, rating double, raters bigint"


class RatingStore:
    """Table of the latest rating for each user and movie.

    Each row is stored as a change record. The table and its change feed therefore share the same
    files, are committed atomically, and are always consistent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertTable(spark, f"{root}/ratings", _CHANGE_SCHEMA, RATING_KEY)
        self._receipts = BatchDigests(spark, f"{root}/receipts/ratings")

    def merge(self, events: DataFrame, batch_no: int) -> None:
        """Upsert ratings by user and movie, ignoring stale and duplicate rows."""
        if not self.table.has_batch(batch_no):
            self.accept(
                self._compare(events.withColumn("batch_no", F.lit(batch_no))), batch_no
            )

    def prepare(
        self, initial_load: DataFrame, updates: DataFrame
    ) -> dict[int, DataFrame]:
        """Merge the initial load if needed, and return the upsert candidates per pending batch.

        The whole backlog is compared with the stored table in a single scan. The batches must
        then be passed to `accept` in order. Raises `LateRowsError` if an applied batch has a new
        row that would have changed the table.
        """
        self._receipts.verify(
            initial_load, updates, self.table.last_batch(), self._holds_news
        )
        self.merge(initial_load, INITIAL_BATCH_NO)
        candidates = self._compare(
            filter_pending_updates(updates, self.table.last_batch())
        )
        key_window = Window.partitionBy(*RATING_KEY).orderBy("batch_no")
        prior_version = F.max("new").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return split_by_batch(
            candidates.withColumn("old", F.greatest("old", prior_version))
        )

    def accept(self, candidates: DataFrame, batch_no: int) -> None:
        """Commit a batch's candidates that have a new key or are newer than the existing version."""
        changes = candidates.filter(_IS_CHANGE).selectExpr(
            "batch_no",
            *RATING_KEY,
            "if(old IS NULL, 'insert', 'update') AS change_type",
            "old.rating AS old_rating",
            "old.epoch_s AS old_epoch_s",
            "new.rating AS new_rating",
            "new.epoch_s AS new_epoch_s",
        )
        self.table.commit(changes, batch_no)

    def catch_up(self, initial_load: DataFrame, updates: DataFrame) -> None:
        """Merge all pending batches, with one commit per batch."""
        for batch_no, candidates in self.prepare(initial_load, updates).items():
            self.accept(candidates, batch_no)

    def current(self) -> DataFrame:
        """Return the current ratings, each with the `batch_no` in which it first arrived."""
        return self.table.read().select(
            *RATING_KEY,
            F.col("new_rating").alias("rating"),
            epoch_to_timestamp("new_epoch_s").alias("ts"),
            "batch_no",
        )

    def changes_in(self, batch_no: int) -> DataFrame:
        """Return the changes from one batch, reading only that batch's files."""
        return self.table.read_batches(batch_no, batch_no)

    def changes_after(self, batch_no: int) -> DataFrame:
        """Return the changes from all batches after `batch_no`."""
        return self.table.read_batches(batch_no + 1)

    def _holds_news(self, events: DataFrame, batch_no: int) -> bool:
        candidates = self._compare(
            events.withColumn("batch_no", F.lit(batch_no)), as_of=batch_no
        )
        return not candidates.filter(_IS_CHANGE).isEmpty()

    def _compare(self, events: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the latest incoming version (`new`) and stored version (`old`) per key and batch."""
        latest_version = F.max(F.struct(*RATING_VERSION_COLUMNS))
        candidates = events.groupBy(*RATING_KEY, "batch_no").agg(
            latest_version.alias("new")
        )
        existing = self.table.read_keys(
            events.select(*RATING_KEY).distinct(), as_of
        ).selectExpr(
            *RATING_KEY, "struct(new_epoch_s AS epoch_s, new_rating AS rating) AS old"
        )
        return candidates.join(existing, list(RATING_KEY), "left")


class RatingCountStore:
    """Current user counts per movie and rating value, maintained from the change feed.

    A replaced rating is retracted by decrementing its count. Unlike subtracting from a
    floating-point sum, this never accumulates rounding error.
    """

    def __init__(self, spark: SparkSession, root: str):
        path = f"{root}/rating_tally"
        keys = ["movie_id", "rating"]
        self.table = CounterTable(
            spark, path, _RATING_COUNTS_SCHEMA, keys, found_by=["movie_id"]
        )

    def apply(self, changes: DataFrame, batch_no: int) -> None:
        """Update the counts from one batch of `RatingStore` changes."""
        deltas = changes.selectExpr(
            "movie_id",
            "stack(2, new_rating, 1, old_rating, -int(change_type = 'update')) AS (rating, step)",
        )
        net_deltas = deltas.groupBy("movie_id", "rating").agg(
            F.sum("step").alias("raters")
        )
        self.table.commit(net_deltas.filter("raters <> 0"), batch_no)

    def moved_in(self, batch_no: int) -> DataFrame:
        """Return the `movie_id` of every count changed by one batch."""
        return self.table.read_batches(batch_no, batch_no).select("movie_id")

    def metrics_of(self, movie_ids: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return `rating_count` and `avg_rating` for the rated movies in `movie_ids`."""
        return (
            self.table.read_keys(movie_ids, as_of)
            .filter("raters > 0")
            .groupBy("movie_id")
            .agg(
                F.expr("sum(if(rating IS NULL, 0, raters)) AS rating_count"),
                F.expr("sum(rating * raters) AS stars"),
            )
            .selectExpr(
                "movie_id",
                "rating_count",
                "try_divide(stars, rating_count) AS avg_rating",
            )
        )


def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating batches in order into the stored table of current ratings."""
    return _update_rating_store(spark, data_dir, output_dir).current()


def rating_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each batch's inserts and updates, with old and new values, for downstream systems."""
    return _update_rating_store(spark, data_dir, output_dir).changes_after(
        INITIAL_BATCH_NO
    )


def _update_rating_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RatingStore:
    store = RatingStore(spark, output_dir or new_scratch_path(spark, "output"))
    store.catch_up(
        *(read_table(spark, data_dir, t) for t in ("ratings", "rating_updates"))
    )
    return store
