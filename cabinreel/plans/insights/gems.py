"""Hidden gems: movies with a high average rating but few ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.stars import GEMS, HiddenGemRule, is_liked
from cabinreel.operators.random_walk import random_walk_with_restart
from cabinreel.operators.totals import with_totals
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import explode_genres, silver_ratings
from cabinreel.runtime.lineage import written_copy
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.sources.tables import read_table


def list_gems(
    summary: DataFrame, movies: DataFrame, rule: HiddenGemRule = GEMS
) -> DataFrame:
    """Return the hidden gems in `movies`, ordered by descending average rating."""
    return (
        summary.filter(rule.holds())
        .join(movies, "movie_id")
        .select("movie_id", "avg_rating", "rating_count", "title")
        .orderBy(F.desc("avg_rating"), "movie_id")
    )


def measure_genre_lift(
    summary: DataFrame, movies: DataFrame, rule: HiddenGemRule = GEMS
) -> DataFrame:
    """Compute each genre's lift: its share of hidden gems divided by its share of ratings.

    This compares movie counts with rating counts, so it favours genres with few ratings. Genres
    without a gem are excluded from both shares.
    """
    genre_counts = (
        explode_genres(summary.join(movies, "movie_id"))
        .groupBy("genre")
        .agg(
            F.count_if(rule.holds()).alias("hidden_count"),
            F.sum("rater_count").alias("overall_count"),
        )
        .filter("hidden_count > 0")
    )
    return (
        with_totals(
            genre_counts,
            all_gems=F.sum("hidden_count"),
            all_ratings=F.sum("overall_count"),
        )
        .selectExpr(
            *genre_counts.columns,
            "hidden_count / all_gems AS hidden_ratio",
            "overall_count / all_ratings AS overall_ratio",
        )
        .withColumn("over_representation", F.expr("hidden_ratio / overall_ratio"))
        .orderBy(F.desc("over_representation"), "genre")
    )


def score_by_random_walk(
    ratings: DataFrame,
    rule: HiddenGemRule = GEMS,
    num_steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score movies by a random walk with restart on the graph of likes, seeded with the gems."""
    ratings = written_copy(ratings)
    gems = summarise_movies(ratings).filter(rule.holds()).select("movie_id")
    likes = ratings.filter(is_liked()).select(*RATING_KEY)
    scores = random_walk_with_restart(
        likes, "movie_id", "user_id", gems, num_steps, restart_prob
    )
    return scores.withColumnRenamed("is_seed", "is_gem")


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with 5 to 49 ratings and an average above four stars."""
    summary = summarise_movies(silver_ratings(spark, data_dir))
    return list_gems(summary, read_table(spark, data_dir, "movies"))


def gem_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by their share of hidden gems relative to their share of ratings."""
    summary = summarise_movies(silver_ratings(spark, data_dir))
    return measure_genre_lift(summary, read_table(spark, data_dir, "movies"))


def gem_affinity_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each movie's affinity to the hidden gems to find additional candidates."""
    return score_by_random_walk(silver_ratings(spark, data_dir))
