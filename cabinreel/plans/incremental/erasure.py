"""Erase accounts from the stored silver tables and propagate the deletes to the gold table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.skew import SkewJoin
from cabinreel.plans.anomalies.detectors import score_user_volume
from cabinreel.plans.incremental.deliveries import INITIAL_BATCH_NO
from cabinreel.plans.incremental.gold import GOLD_SCHEMA
from cabinreel.plans.layers.gold import build_gold, summarise_movies
from cabinreel.plans.layers.silver import silver_ratings, silver_tags
from cabinreel.runtime.concurrency import run_together
from cabinreel.runtime.lineage import written_copy
from cabinreel.sources.keyed_tables import UpsertTable
from cabinreel.sources.tables import read_table
from cabinreel.sources.warehouse import Warehouse

_RATINGS, _TAGS = "silver/ratings", "silver/tags"
_SILVER_TABLES = (_RATINGS, _TAGS)


class ErasableStore:
    """Silver ratings, silver tags and the gold table under one root, by default a new directory."""

    def __init__(self, spark: SparkSession, movies: DataFrame, root: str | None = None):
        self._movies = movies
        self.silver = Warehouse(spark, root)
        path = f"{self.silver.root}/movie_genre_metrics"
        self.gold = UpsertTable(spark, path, GOLD_SCHEMA, ["movie_id"])

    def load(self, ratings: DataFrame, tags: DataFrame) -> DataFrame:
        """Write any of the three tables that do not exist yet. This never undoes an erasure.

        Returns the rows of `ratings`, which must be read before the next erasure. They come from the
        stored table only if this call wrote it, since an existing one may have had accounts erased.
        """
        inputs = zip(_SILVER_TABLES, (ratings, tags))
        missing = {name: df for name, df in inputs if not self.silver.has(name)}
        write_tasks = [
            partial(self.silver.publish, name, df) for name, df in missing.items()
        ]
        written = dict(zip(missing, run_together(self.silver.spark, write_tasks)))
        self.gold.commit(
            self._metrics(*map(self.silver.read, _SILVER_TABLES)), INITIAL_BATCH_NO
        )
        return written.get(_RATINGS, ratings)

    def erase(self, accounts: DataFrame) -> None:
        """Delete all rows for each `user_id` in `accounts`. Unknown or duplicate ids are allowed.

        Gold rows for the affected movies are corrected first. Until the silver rows are deleted
        too, a restart finds the same movies and writes the same corrections.

        Older versions of the silver tables are expired. See `Warehouse.withdraw_history` for
        which files are deleted, and `Warehouse.awaiting_deletion` for the others.
        """
        accounts = written_copy(accounts.select("user_id").distinct())
        account_count = accounts.count()
        stored_ratings, stored_tags = map(self.silver.read, _SILVER_TABLES)
        account_joins = [
            partial(SkewJoin(df, "user_id").look_up, df, accounts, size=account_count)
            for df in (stored_ratings, stored_tags)
        ]
        affected_movies = written_copy(
            _get_affected_movies(*(join("left_semi") for join in account_joins))
        )
        has_deletes = affected_movies.agg(
            F.bool_or("is_rated"), F.bool_or("is_tagged")
        ).first()
        ratings, tags = (join("left_anti") for join in account_joins)
        if any(has_deletes):
            # Null ids have no gold rows, and filtering them here lets the joins share one shuffle.
            affected_ids = affected_movies.filter(all_not_null("movie_id")).select(
                "movie_id"
            )
            affected_tags = SkewJoin(stored_tags, "movie_id").join(
                tags, affected_ids, "left_semi"
            )
            metrics = self._metrics(ratings, affected_tags, only=affected_ids)
            # A null genre is a tombstone for a movie with no rows left. Hashing a partition's ids
            # uses less memory than sorting both the ids and the gold rows.
            corrections = affected_ids.hint("shuffle_hash").join(
                metrics, "movie_id", "left"
            )
            self.gold.commit(corrections, self.gold.last_batch() + 1)
        for name, is_changed, df in zip(_SILVER_TABLES, has_deletes, (ratings, tags)):
            if is_changed:
                self.silver.publish(name, df)
            self.silver.withdraw_history(name)

    def current(self) -> DataFrame:
        """Return the current gold table, excluding tombstones."""
        return self.gold.read().filter(all_not_null("genre"))

    def _metrics(
        self, ratings: DataFrame, tags: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        """Compute gold rows for all movies, or for the stored list of ids in `only`.

        Spark filters the ratings by a short list before aggregating. A long list is joined to one
        row per movie, so neither case needs skew detection.
        """
        summary = summarise_movies(ratings)
        if only is not None:
            summary = summary.join(only, "movie_id", "left_semi")
        return build_gold(summary, tags, self._movies)


def _get_affected_movies(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per `movie_id` in either table, with `is_rated` and `is_tagged` flags."""
    rated = ratings.selectExpr("movie_id", "true AS is_rated", "false AS is_tagged")
    tagged = tags.selectExpr("movie_id", "false AS is_rated", "true AS is_tagged")
    flags = (F.bool_or(name).alias(name) for name in ("is_rated", "is_tagged"))
    return rated.union(tagged).groupBy("movie_id").agg(*flags)


def account_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Erase accounts, by default those with anomalous volume, and return the updated gold table."""
    ratings = silver_ratings(spark, data_dir)
    store = ErasableStore(spark, read_table(spark, data_dir, "movies"), output_dir)
    ratings = store.load(ratings, silver_tags(spark, data_dir))
    store.erase(
        score_user_volume(ratings).filter("is_anomaly")
        if accounts is None
        else accounts
    )
    return store.current()
