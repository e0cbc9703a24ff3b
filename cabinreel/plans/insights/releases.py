"""Recent releases and rating metrics by movie age."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.text import title_without_year
from cabinreel.functions.times import SECONDS_PER_DAY, epoch_to_timestamp, utc_year
from cabinreel.operators.latest import keep_latest_at_scale
from cabinreel.operators.totals import cross_join_scalars, with_totals
from cabinreel.plans.insights.genres import count_by_movie_and_year
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import (
    silver_ratings,
    with_release_year,
    with_timestamp,
)
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.schemas import RATING_KEY, RATING_VERSION_COLUMNS
from cabinreel.sources.tables import read_table

RECENT_YEARS = 1


def find_cutoff(
    df: DataFrame, timestamp_col: str, lookback_years: int = RECENT_YEARS
) -> DataFrame:
    """Return one row with the `latest_year` in `timestamp_col` and the recency `cutoff_year`.

    The cutoff is derived from the data rather than the system clock, so results for an old export
    are reproducible.
    """
    latest = df.agg(utc_year(F.max(timestamp_col)).alias("latest_year"))
    return latest.withColumn("cutoff_year", F.col("latest_year") - lookback_years)


def list_recent_releases(
    summary: DataFrame, movies: DataFrame, lookback_years: int = RECENT_YEARS
) -> DataFrame:
    """Return rated movies released in or after the cutoff year, by descending rating count."""
    dated_movies = cross_join_scalars(
        with_release_year(movies), find_cutoff(summary, "last_rated", lookback_years)
    )
    return (
        dated_movies.filter("release_year >= cutoff_year")
        .join(summary, "movie_id")
        .select(
            "movie_id",
            "title",
            "release_year",
            "avg_rating",
            "rating_count",
            "latest_year",
            "cutoff_year",
        )
        .orderBy(*_popularity_order())
    )


def label_releases(releases: DataFrame, top_n: int = 10) -> DataFrame:
    """Label the `top_n` most rated rows of `list_recent_releases` with the title minus its year."""
    return (
        releases.orderBy(*_popularity_order())
        .limit(top_n)
        .select(
            "movie_id",
            title_without_year().alias("label"),
            "avg_rating",
            "rating_count",
        )
    )


def list_debuts(
    events: DataFrame, movies: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Return movies first rated within `lookback_days` of the latest event.

    Superseded ratings count when determining a movie's first rating.
    """
    deduplicated = keep_latest_at_scale(
        events, RATING_KEY, RATING_VERSION_COLUMNS, first_s=F.min("epoch_s")
    )
    movie_stats = materialize(
        deduplicated.groupBy("movie_id").agg(
            F.min("first_s").alias("debut_s"),
            F.max("epoch_s").alias("last_s"),
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    return (
        with_totals(
            movie_stats, since_s=F.max("last_s") - lookback_days * SECONDS_PER_DAY
        )
        .filter("debut_s > since_s")
        .join(movies, "movie_id")
        .withColumn("first_rated", epoch_to_timestamp("debut_s"))
        .select("movie_id", "title", "first_rated", "rating_count", "avg_rating")
    )


def aggregate_by_release_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by years since release. The age is negative before the release year."""
    return (
        count_by_movie_and_year(ratings.filter(all_not_null("rating", "ts")))
        .join(
            with_release_year(movies).filter(all_not_null("release_year")), "movie_id"
        )
        .groupBy(F.expr("year - release_year AS age_years"))
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.count("*").alias("movie_count"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
        )
    )


def recency_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year of the latest rating and the earliest release year considered recent."""
    return find_cutoff(with_timestamp(read_table(spark, data_dir, "ratings")), "ts")


def recent_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated movies released in the data's last two calendar years or later.

    Results are ordered by rating count and then average rating, both descending.
    """
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return list_recent_releases(summary, read_table(spark, data_dir, "movies"))


def recent_release_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short display names for the ten most rated recent releases, for charts and menus."""
    return label_releases(recent_releases(spark, data_dir))


def trailing_year_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies first rated in the trailing twelve months.

    The first rating date is more granular than the release year in the title.
    """
    events, movies = (
        read_table(spark, data_dir, table) for table in ("ratings", "movies")
    )
    return list_debuts(events, movies)


def rating_by_release_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating count and average rating by years since release."""
    movies = read_table(spark, data_dir, "movies")
    return aggregate_by_release_age(silver_ratings(spark, data_dir), movies)


def _popularity_order() -> list[Column]:
    return [F.desc("rating_count"), F.desc("avg_rating"), F.asc("movie_id")]
