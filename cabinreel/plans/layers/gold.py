"""Gold layer: metrics per movie, and per movie and genre.

Ratings and tags are pre-aggregated to one row per movie before being joined to genres. This avoids
join skew from popular movies and fan-out of fact rows by genre.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import distinct_genres, split_genres
from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.scoring import sample_stddev
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.sources.tables import read_table
from cabinreel.sources.warehouse import Warehouse

GOLD_METRICS = ("avg_rating", "rating_count", "tag_count")


def summarise_movies(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ratings by `movie_id` and `group_cols` into the `summary` used by downstream jobs.

    `rating_count` excludes null ratings and `rater_count` includes them.
    """
    return ratings.groupBy("movie_id", *group_cols).agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
        sample_stddev("rating").alias("rating_stddev"),
        F.sum("rating").alias("rating_sum"),
        F.count("*").alias("rater_count"),
        F.max("ts").alias("last_rated"),
    )


def count_tags(tags: DataFrame, group_key: str = "movie_id") -> DataFrame:
    """Count non-null tags per `group_key`, including duplicates."""
    return tags.groupBy(group_key).agg(F.count("tag").alias("tag_count"))


def with_tag_count(
    df: DataFrame, tags: DataFrame, join_key: str = "movie_id"
) -> DataFrame:
    """Add `tag_count` to a DataFrame with one row per `join_key`, defaulting to 0."""
    return df.join(count_tags(tags, join_key), join_key, "left").fillna(
        {"tag_count": 0}
    )


def explode_gold_by_genre(movie_stats: DataFrame) -> DataFrame:
    """Explode rows of `movie_id`, `genres` and the gold metrics into one row per movie and genre.

    A genre listed several times yields one row with its counts multiplied, matching a join with
    the bridge table. A movie without genres yields one row with a null genre.
    """
    return (
        movie_stats.withColumn("labels", split_genres())
        .withColumn("genre", F.explode_outer(F.array_distinct("labels")))
        .withColumn(
            "listings", F.expr("size(labels) - size(array_remove(labels, genre))")
        )
        .selectExpr(
            "movie_id",
            "genre",
            "avg_rating",
            "rating_count * listings AS rating_count",
            "tag_count * listings AS tag_count",
        )
    )


def build_gold(summary: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Build the gold table, with one row per genre for each rated movie in `movies`."""
    movie_stats = with_tag_count(summary, tags).join(movies, "movie_id")
    return explode_gold_by_genre(movie_stats).filter(all_not_null("genre"))


def describe_metrics(gold: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min and max of each gold metric as numbers, in a single pass."""
    statistics = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.avg(metric).alias("mean_value"),
            sample_stddev(metric).alias("stddev_value"),
            F.min(metric).cast("double").alias("min_value"),
            F.max(metric).cast("double").alias("max_value"),
        )
        for metric in GOLD_METRICS
    ]
    return gold.agg(F.array(*statistics).alias("metrics")).select(F.inline("metrics"))


def rank_genres_by_quality(
    summary: DataFrame, movies: DataFrame, decimals: int = 3
) -> DataFrame:
    """Rank genres by the unweighted mean of their movies' average ratings."""
    return (
        summary.join(movies, "movie_id")
        .select("avg_rating", F.explode(distinct_genres()).alias("genre"))
        .groupBy("genre")
        .agg(
            F.round(F.avg("avg_rating"), decimals).alias("mean_avg_rating"),
            F.count("*").alias("movie_count"),
        )
        .orderBy(F.desc("mean_avg_rating"), "genre")
    )


def movie_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, count and standard deviation of each rated movie's current ratings."""
    summary = summarise_movies(silver_ratings(spark, data_dir))
    return summary.select("movie_id", "avg_rating", "rating_count", "rating_stddev")


def gold_movie_genre_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the gold table of average rating, rating count and tag count per movie and genre."""
    gold = _build_gold_from_inputs(spark, data_dir)
    return Warehouse(spark, output_dir).publish("gold/movie_genre_metrics", gold)


def gold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the three gold metrics, to sanity-check their ranges."""
    return describe_metrics(_build_gold_from_inputs(spark, data_dir))


def genre_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by the mean of their movies' average ratings."""
    summary = summarise_movies(silver_ratings(spark, data_dir))
    return rank_genres_by_quality(summary, read_table(spark, data_dir, "movies"))


def _build_gold_from_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold(
        summarise_movies(silver_ratings(spark, data_dir)),
        read_table(spark, data_dir, "tags"),
        read_table(spark, data_dir, "movies"),
    )
