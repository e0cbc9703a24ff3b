"""Incrementally refresh the gold table for only the movies affected by each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabinreel.functions.nulls import all_not_null
from cabinreel.plans.incremental.deliveries import LateRowsError
from cabinreel.plans.incremental.movies import MovieStore
from cabinreel.plans.incremental.ratings import RatingStore, RatingCountStore
from cabinreel.plans.layers.gold import count_tags, explode_gold_by_genre
from cabinreel.runtime.concurrency import run_in_lanes, run_together
from cabinreel.runtime.lineage import materialize, new_scratch_path
from cabinreel.sources.keyed_tables import UpsertTable
from cabinreel.sources.tables import read_table

GOLD_SCHEMA = """
    movie_id bigint, genre string, avg_rating double, rating_count bigint, tag_count bigint
"""


class GoldStore:
    """The gold table and its upstream rating, rating count and movie tables.

    Means come from the rating counts, so a new rating of a popular movie does not re-aggregate all
    its ratings. The counts also cover unknown movie ids, whose rows appear once the movie arrives.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._ratings = RatingStore(spark, root)
        self._tally = RatingCountStore(spark, root)
        self._movies = MovieStore(spark, root)
        self.table = UpsertTable(
            spark, f"{root}/movie_genre_metrics", GOLD_SCHEMA, ["movie_id"]
        )

    def catch_up(
        self,
        events: DataFrame,
        rating_updates: DataFrame,
        movies: DataFrame,
        movie_updates: DataFrame,
        tags: DataFrame,
    ) -> None:
        """Apply every batch missing from the gold table, including the initial load.

        The ratings and movies of a batch must arrive together.
        """
        rating_batches, movie_batches, tag_counts = run_together(
            self._spark,
            [
                partial(self._ratings.prepare, events, rating_updates),
                partial(self._movies.prepare, movies, movie_updates),
                partial(materialize, count_tags(tags)),
            ],
        )
        earliest_batch = min({*rating_batches, *movie_batches}, default=None)
        if earliest_batch is not None and self._tally.table.has_batch(earliest_batch):
            raise LateRowsError(earliest_batch)
        # After an interrupted run, the rating and movie tables may be ahead of the gold table.
        merged_batches = self._ratings.table.batches() | self._movies.table.batches()

        def merge_movies(batch_no: int) -> None:
            if batch_no in movie_batches:
                self._movies.merge(movie_batches[batch_no], batch_no)

        def merge_ratings(batch_no: int) -> None:
            if batch_no in rating_batches:
                self._ratings.accept(rating_batches[batch_no], batch_no)

        run_in_lanes(
            self._spark,
            sorted(
                {*merged_batches, *rating_batches, *movie_batches}
                - self.table.batches()
            ),
            merge_movies,
            merge_ratings,
            lambda batch_no: self._tally.apply(
                self._ratings.changes_in(batch_no), batch_no
            ),
            lambda batch_no: self._refresh(tag_counts, batch_no),
        )

    def current(self) -> DataFrame:
        """Return the current gold table, excluding tombstones."""
        return self.table.read().filter(all_not_null("genre"))

    def _refresh(self, tag_counts: DataFrame, batch_no: int) -> None:
        """Replace all rows of the affected movies. One with no genres gets a null-genre tombstone."""
        upserted_ids = self._movies.changes_in(batch_no).select("movie_id")
        affected_ids = self._tally.moved_in(batch_no).union(upserted_ids)
        movie_metrics = (
            self._tally.metrics_of(affected_ids, as_of=batch_no)
            .join(
                self._movies.table.read_keys(affected_ids, as_of=batch_no), "movie_id"
            )
            .join(tag_counts, "movie_id", "left")
            .fillna({"tag_count": 0})
        )
        self.table.commit(explode_gold_by_genre(movie_metrics), batch_no)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the rating and movie batches to the stored gold table without a full rebuild."""
    store = GoldStore(spark, output_dir or new_scratch_path(spark, "output"))
    tables = ("ratings", "rating_updates", "movies", "movie_updates", "tags")
    store.catch_up(*(read_table(spark, data_dir, table) for table in tables))
    return store.current()
