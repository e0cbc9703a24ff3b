"""Catalog reports: composition, audience reach, backtest and refresh diff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import SECONDS_PER_DAY
from cabinreel.operators.histogram import histogram
from cabinreel.operators.latest import keep_latest, keep_latest_at_scale
from cabinreel.operators.totals import with_totals
from cabinreel.plans.catalog.policy import DEFAULT_POLICY, CatalogPolicy
from cabinreel.plans.catalog.selection import build_catalog, inflight_catalog
from cabinreel.plans.insights.audience import find_favourite_genres
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import explode_genres, silver_ratings, with_timestamp
from cabinreel.runtime.lineage import materialize, written_copy
from cabinreel.sources.schemas import RATING_KEY, RATING_VERSION_COLUMNS
from cabinreel.sources.tables import read_table


def count_sections(catalog: DataFrame) -> DataFrame:
    """Count the movies in each non-empty catalog section."""
    section_counts = catalog.groupBy("selection_reason").agg(
        F.count("*").alias("movie_count")
    )
    return section_counts.orderBy("selection_reason")


def count_genres(catalog: DataFrame) -> DataFrame:
    """Count the occurrences of each genre in the catalog, most frequent first."""
    genre_counts = (
        explode_genres(catalog).groupBy("genre").agg(F.count("*").alias("movie_count"))
    )
    return genre_counts.orderBy(F.desc("movie_count"), "genre")


def measure_reach(
    catalog: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Group users by favourite genre and count those who like at least one catalog movie.

    `ratings` should be materialized. `taste` is null for users whose liked movies have no genre.
    """
    tagged_movies = movies.join(
        catalog.select("movie_id", "selection_reason"), "movie_id", "left"
    )
    user_genres = find_favourite_genres(
        ratings, tagged_movies, liked_titles=F.count("selection_reason")
    )
    return user_genres.groupBy(F.col("favourite_genre").alias("taste")).agg(
        F.count("*").alias("user_count"),
        F.expr("count_if(liked_titles > 0) AS reached_users"),
        F.expr("count_if(liked_titles > 0) / count(*) AS reach"),
        F.avg("liked_titles").alias("avg_liked_titles"),
    )


def backtest_catalog(
    events: DataFrame,
    movies: DataFrame,
    holdout_days: int = 365,
    policy: CatalogPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a catalog without the last `holdout_days` of data and add that period's metrics."""
    split = with_totals(
        events.filter(all_not_null("epoch_s")),
        chosen_at=F.max("epoch_s") - holdout_days * SECONDS_PER_DAY,
    ).withColumn("is_later", F.expr("epoch_s > chosen_at"))
    ratings = with_timestamp(
        keep_latest_at_scale(split, [*RATING_KEY, "is_later"], RATING_VERSION_COLUMNS)
    )
    summaries = materialize(summarise_movies(ratings, "is_later"))
    holdout_metrics = summaries.filter("is_later").selectExpr(
        "movie_id", "rating_count AS later_count", "avg_rating AS later_avg_rating"
    )
    return (
        build_catalog(summaries.filter("NOT is_later"), movies, policy)
        .select("movie_id", "selection_reason", "avg_rating", "rating_count")
        .join(holdout_metrics, "movie_id", "left")
        .fillna({"later_count": 0})
    )


def compare_catalogs(old: DataFrame, new: DataFrame, movies: DataFrame) -> DataFrame:
    """Diff two catalogs, returning each movie's title, old and new section, and change type."""
    change = (
        F.when(F.isnull("old_reason"), "added")
        .when(F.isnull("new_reason"), "removed")
        .when(F.expr("old_reason <> new_reason"), "moved")
        .otherwise("kept")
    )
    return (
        old.selectExpr("movie_id", "selection_reason AS old_reason")
        .join(
            new.selectExpr("movie_id", "selection_reason AS new_reason"),
            "movie_id",
            "full",
        )
        .join(movies, "movie_id")
        .select(
            "movie_id", "title", "old_reason", "new_reason", change.alias("change_type")
        )
    )


def plan_refresh(
    events: DataFrame,
    movies: DataFrame,
    new_events: DataFrame,
    movie_updates: DataFrame,
    policy: CatalogPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Diff the catalog before and after the update batches, shuffling the ratings only once."""
    version = F.struct(*RATING_VERSION_COLUMNS)
    versions = (
        events.unionByName(new_events, allowMissingColumns=True)
        .groupBy(*RATING_KEY)
        .agg(
            F.max(F.when(F.isnull("batch_no"), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .unpivot(list(RATING_KEY), ["old", "new"], "state", "version")
        .filter(all_not_null("version"))
        .select("movie_id", "state", "version.*")
    )
    summaries = materialize(summarise_movies(with_timestamp(versions), "state"))
    movie_versions = movies.unionByName(movie_updates, allowMissingColumns=True)
    latest_movies = keep_latest(
        movie_versions, ["movie_id"], ["batch_no", "title", "genres"]
    )
    return compare_catalogs(
        build_catalog(summaries.filter("state = 'old'"), movies, policy),
        build_catalog(summaries.filter("state = 'new'"), latest_movies, policy),
        latest_movies,
    )


def catalog_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each catalog section, to reveal any that are underfilled."""
    return count_sections(inflight_catalog(spark, data_dir))


def catalog_genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog's movies per genre, including genres without a quota."""
    return count_genres(inflight_catalog(spark, data_dir))


def catalog_score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram of the composite scores of the catalog's movies."""
    catalog = materialize(inflight_catalog(spark, data_dir))
    return histogram(catalog, "composite_score", bins, "movie_count")


def catalog_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of users who like at least one catalog movie, by favourite genre."""
    ratings = written_copy(silver_ratings(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    catalog = build_catalog(materialize(summarise_movies(ratings)), movies)
    return measure_reach(catalog, ratings, movies)


def catalog_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog as of a year before the latest rating and evaluate it on later ratings."""
    events, movies = (
        read_table(spark, data_dir, table) for table in ("ratings", "movies")
    )
    return backtest_catalog(events, movies)


def catalog_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog titles to add, remove, move or keep after applying the update batches."""
    tables = ("ratings", "movies", "rating_updates", "movie_updates")
    return plan_refresh(*(read_table(spark, data_dir, table) for table in tables))
