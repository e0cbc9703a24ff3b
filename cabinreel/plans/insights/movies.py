"""Per-movie profiles, rating history and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.stars import GEMS, HiddenGemRule, is_liked
from cabinreel.functions.times import epoch_to_timestamp, utc_year
from cabinreel.operators.latest import keep_latest_at_scale
from cabinreel.operators.neighbours import nearest_neighbours
from cabinreel.operators.ranking import with_running_total
from cabinreel.plans.layers.gold import with_tag_count
from cabinreel.plans.layers.silver import silver_ratings, with_release_year
from cabinreel.sources.schemas import RATING_KEY, RATING_VERSION_COLUMNS
from cabinreel.sources.tables import read_table
from cabinreel.sources.warehouse import Warehouse


def profile_movies(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Enrich every movie, rated or not, with its year, external ids, rating stats and tag count."""
    enriched = (
        with_release_year(movies)
        .drop("genres")
        .join(links, "movie_id", "left")
        .join(_describe_ratings(ratings), "movie_id", "left")
    )
    return with_tag_count(enriched, tags).fillna({"rating_count": 0})


def _describe_ratings(ratings: DataFrame) -> DataFrame:
    """Compute count, mean, exact median and time range per movie, sorting only distinct ratings."""
    histogram = (
        ratings.filter(all_not_null("rating"))
        .groupBy("movie_id", "rating")
        .agg(
            F.count("*").alias("uses"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    is_median_bin = "2 * up_to_here >= total AND 2 * (up_to_here - uses) <= total"
    return (
        with_running_total(histogram, "movie_id", "rating", "uses")
        .groupBy("movie_id")
        .agg(
            F.sum("uses").alias("rating_count"),
            F.expr("sum(rating * uses) / sum(uses) AS avg_rating"),
            F.expr(f"avg(rating) FILTER (WHERE {is_median_bin}) AS median_rating"),
            F.min("first").alias("first_rated"),
            F.max("last").alias("last_rated"),
        )
    )


def build_year_end_snapshots(
    events: DataFrame, rule: HiddenGemRule = GEMS
) -> DataFrame:
    """Compute each movie's rating count, mean and gem status at the end of each year it was rated.

    A user's last rating in a year is valid until the next year in which they rate the movie again.
    Ratings are pre-aggregated by validity interval and then added to each year the interval
    covers. Nothing is ever subtracted, so superseded ratings cannot affect later totals.
    """
    dated_events = events.filter(all_not_null("epoch_s")).withColumn(
        "year", utc_year(epoch_to_timestamp())
    )
    intervals = (
        keep_latest_at_scale(
            dated_events, [*RATING_KEY, "year"], RATING_VERSION_COLUMNS
        )
        .withColumn(
            "until",
            F.lead("year").over(Window.partitionBy(*RATING_KEY).orderBy("year")),
        )
        .groupBy("movie_id", "year", "until")
        .agg(F.count("rating").alias("ratings"), F.sum("rating").alias("stars"))
    )
    covered_years = "filter(rated_in, y -> y >= year AND (until IS NULL OR y < until))"
    return (
        intervals.withColumn(
            "rated_in", F.collect_set("year").over(Window.partitionBy("movie_id"))
        )
        .selectExpr("movie_id", f"explode({covered_years}) AS year", "ratings", "stars")
        .groupBy("movie_id", "year")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
        )
        .withColumn("is_gem", rule.holds())
    )


def rank_similar_movies(
    ratings: DataFrame, top_n: int = 10, min_overlap: int = 5
) -> DataFrame:
    """Return each movie's `top_n` neighbours by Jaccard similarity of the users who liked them."""
    likes = ratings.filter(is_liked())
    neighbours = nearest_neighbours(likes, "movie_id", "user_id", min_overlap, top_n)
    return neighbours.toDF(
        "movie_id", "rank", "similar_movie_id", "shared_fans", "similarity"
    )


def movie_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per movie with its release year, external ids, and rating and tag metrics."""
    movies, tags, links = (
        read_table(spark, data_dir, t) for t in ("movies", "tags", "links")
    )
    profiles = profile_movies(movies, silver_ratings(spark, data_dir), tags, links)
    return Warehouse(spark, output_dir).publish("gold/movie_profiles", profiles)


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-end snapshots of each movie's rating metrics."""
    return build_year_end_snapshots(read_table(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies, to recommend when it is unavailable on board."""
    return rank_similar_movies(silver_ratings(spark, data_dir))
