"""Genre trends and top movies per genre.

Ratings are pre-aggregated per movie before being joined to genres.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.genres import distinct_genres, genres_with_rollup
from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import utc_year
from cabinreel.operators.ranking import top_per_group, top_rows
from cabinreel.operators.totals import with_totals
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import (
    explode_genres,
    silver_ratings,
    with_release_year,
)
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.tables import read_table

TOP_GENRES = 10


def count_by_movie_and_year(ratings: DataFrame) -> DataFrame:
    """Return the count and sum of non-null ratings per movie and UTC year."""
    return ratings.groupBy("movie_id", utc_year().alias("year")).agg(
        F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def rank_genres_by_volume(
    summary: DataFrame, movies: DataFrame, top_n: int = TOP_GENRES
) -> DataFrame:
    """Return the `top_n` most rated genres. A rating counts towards every genre its movie lists."""
    exploded = explode_genres(summary.join(movies, "movie_id"))
    totals = exploded.groupBy("genre").agg(F.sum("rating_count").alias("total_ratings"))
    return _get_most_rated_genres(totals, top_n).select(
        "genre", "rank", "total_ratings"
    )


def compute_top_genre_trends(
    ratings: DataFrame, movies: DataFrame, top_n: int = TOP_GENRES
) -> DataFrame:
    """Return yearly rating counts for the `top_n` genres, each with its all-time `rank`.

    Yearly counts are collected into a small array per genre before ranking, to avoid joining back.
    """
    yearly_counts = (
        explode_genres(count_by_movie_and_year(ratings).join(movies, "movie_id"))
        .groupBy("genre", "year")
        .agg(F.sum("rating_count").alias("rating_count"))
    )
    genre_totals = yearly_counts.groupBy("genre").agg(
        F.sum("rating_count").alias("total_ratings"),
        F.collect_list(F.struct("year", "rating_count")).alias("years"),
    )
    return (
        _get_most_rated_genres(genre_totals, top_n)
        .select("genre", F.inline("years"), "rank")
        .orderBy("rank", "year")
    )


def compute_yearly_genre_shares(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's yearly share of ratings, rank and year-over-year change in share."""
    counts = (
        count_by_movie_and_year(ratings.filter(all_not_null("rating", "ts")))
        .join(movies, "movie_id")
        .withColumn("genre", F.explode(genres_with_rollup()))
        .groupBy("genre", "year")
        .agg(F.sum("rating_count").alias("rating_count"))
    )
    year_window = Window.partitionBy("year")
    year_total = F.max(F.when(F.isnull("genre"), F.col("rating_count"))).over(
        year_window
    )
    year_rank = F.row_number().over(
        year_window.orderBy(F.desc("rating_count"), "genre")
    )
    prev_year_window = Window.partitionBy("genre").orderBy("year").rangeBetween(-1, -1)
    return (
        counts.withColumn("rating_share", F.col("rating_count") / year_total)
        .filter(all_not_null("genre"))
        .withColumn("year_rank", year_rank)
        .withColumn(
            "share_change",
            F.col("rating_share") - F.max("rating_share").over(prev_year_window),
        )
    )


def aggregate_by_decade_and_genre(summary: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie count, rating count and average rating by release decade and genre.

    A null decade or genre marks a rollup. Rollup rows are generated explicitly because a cube
    would count a movie once per genre in the totals.
    """
    decade = F.col("release_year") - F.col("release_year") % 10
    return (
        with_release_year(movies)
        .filter(all_not_null("release_year"))
        .join(summary, "movie_id", "left")
        .withColumn("decade", F.explode(F.array(decade, F.lit(None))))
        .withColumn("genre", F.explode(genres_with_rollup()))
        .groupBy("decade", "genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"),
            F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias(
                "avg_rating"
            ),
        )
    )


def rank_movies_per_genre(
    summary: DataFrame, movies: DataFrame, top_n: int = 10, prior_weight: float = 10.0
) -> DataFrame:
    """Return the `top_n` movies per genre by damped mean (Bayesian average).

    Each movie is smoothed by adding `prior_weight` pseudo-ratings at the global mean.
    """
    rated_movies = with_totals(
        summary.filter("rating_count > 0"),
        overall_mean=F.try_divide(F.sum("rating_sum"), F.sum("rating_count")),
    )
    damped_sum = F.col("rating_sum") + F.col("overall_mean") * prior_weight
    scored_movies = (
        rated_movies.withColumn(
            "damped_rating", damped_sum / (F.col("rating_count") + prior_weight)
        )
        .join(movies, "movie_id")
        .withColumn("genre", F.explode(distinct_genres()))
        .select("genre", "movie_id", "title", "rating_count", "damped_rating")
    )
    order_by = [F.desc("damped_rating"), F.desc("rating_count"), "movie_id"]
    return top_per_group(scored_movies, ["genre"], order_by, top_n).select(
        "genre", "rank", "movie_id", "title", "rating_count", "damped_rating"
    )


def top_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly rating counts for the ten most rated genres."""
    return compute_top_genre_trends(
        silver_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def top_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated genres of all time."""
    summary = summarise_movies(silver_ratings(spark, data_dir))
    return rank_genres_by_volume(summary, read_table(spark, data_dir, "movies"))


def genre_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's year-over-year change in rating share, independent of overall growth."""
    movies = read_table(spark, data_dir, "movies")
    return compute_yearly_genre_shares(silver_ratings(spark, data_dir), movies)


def decade_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie counts and rating metrics by release decade and genre."""
    summary = summarise_movies(silver_ratings(spark, data_dir))
    return aggregate_by_decade_and_genre(summary, read_table(spark, data_dir, "movies"))


def damped_genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by damped mean, so one high rating cannot dominate."""
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return rank_movies_per_genre(summary, read_table(spark, data_dir, "movies"))


def _get_most_rated_genres(genre_totals: DataFrame, top_n: int) -> DataFrame:
    return top_rows(genre_totals, [F.desc("total_ratings"), "genre"], top_n)
