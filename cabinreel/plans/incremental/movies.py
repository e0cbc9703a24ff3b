"""Incremental upserts to the movie table and its genre bridge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import split_genres
from cabinreel.functions.nulls import all_not_null
from cabinreel.plans.incremental.deliveries import BatchDigests, get_pending_batches
from cabinreel.plans.layers.silver import with_release_year
from cabinreel.runtime.concurrency import run_in_lanes
from cabinreel.runtime.lineage import new_scratch_path
from cabinreel.sources.keyed_tables import UpsertTable
from cabinreel.sources.tables import enforce_keys, read_table

_MOVIE_SCHEMA = (
    "movie_id bigint, title string, genres string, release_year int, batch_no int"
)
_BRIDGE_SCHEMA = "movie_id bigint, genre string"


class MovieStore:
    """Movie table with one row per movie, taken from the latest batch that contained it."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertTable(spark, f"{root}/movies", _MOVIE_SCHEMA, ["movie_id"])
        self._receipts = BatchDigests(spark, f"{root}/receipts/movies")

    def prepare(
        self, initial_load: DataFrame, updates: DataFrame
    ) -> dict[int, DataFrame]:
        """Return the batches to `merge`. Raise `LateRowsError` if an applied batch has new rows."""
        last_applied = self.table.last_batch()
        self._receipts.verify(initial_load, updates, last_applied, self._holds_news)
        return get_pending_batches(initial_load, updates, last_applied)

    def merge(self, raw_movies: DataFrame, batch_no: int) -> None:
        """Upsert whole rows; nulls also overwrite existing values."""
        movies = with_release_year(enforce_keys(raw_movies, "movies"))
        self.table.commit(movies.withColumn("batch_no", F.lit(batch_no)), batch_no)

    def changes_in(self, batch_no: int) -> DataFrame:
        """Return the rows written by one batch."""
        return self.table.read_batches(batch_no, batch_no)

    def _holds_news(self, raw_movies: DataFrame, batch_no: int) -> bool:
        movies = enforce_keys(raw_movies, "movies")
        return not movies.subtract(
            self.changes_in(batch_no).select(*movies.columns)
        ).isEmpty()


class GenreBridge:
    """Bridge table with one row per genre label of each stored movie."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertTable(
            spark, f"{root}/movie_genres", _BRIDGE_SCHEMA, ["movie_id"]
        )

    def replace(self, movies: DataFrame, batch_no: int) -> None:
        """Replace all rows of the given movies. One with no genres gets a null-genre tombstone."""
        movie_genres = movies.select(
            "movie_id", F.explode_outer(split_genres()).alias("genre")
        )
        self.table.commit(movie_genres, batch_no)

    def current(self) -> DataFrame:
        """Return the current bridge table, excluding tombstones."""
        return self.table.read().filter(all_not_null("genre"))


def update_movies(initial_load: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Update the movie and bridge tables under `root`, and return movies with bridge row counts."""
    spark = initial_load.sparkSession
    movie_store = MovieStore(spark, root)
    bridge = GenreBridge(spark, root)
    pending_batches = movie_store.prepare(initial_load, updates)

    def merge_movies(batch_no: int) -> None:
        if batch_no in pending_batches:
            movie_store.merge(pending_batches[batch_no], batch_no)

    # After an interrupted run, the movie table may be ahead of the bridge table.
    run_in_lanes(
        spark,
        sorted(
            {*movie_store.table.batches(), *pending_batches} - bridge.table.batches()
        ),
        merge_movies,
        lambda batch_no: bridge.replace(movie_store.changes_in(batch_no), batch_no),
    )
    genre_counts = (
        bridge.current().groupBy("movie_id").agg(F.count("*").alias("bridge_rows"))
    )
    return (
        movie_store.table.read()
        .join(genre_counts, "movie_id", "left")
        .fillna({"bridge_rows": 0})
        .select(
            "movie_id", "title", "genres", "release_year", "bridge_rows", "batch_no"
        )
    )


def movies_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected movies, updating their stored release years and genres."""
    initial_load, updates = (
        read_table(spark, data_dir, t) for t in ("movies", "movie_updates")
    )
    return update_movies(
        initial_load, updates, output_dir or new_scratch_path(spark, "output")
    )
