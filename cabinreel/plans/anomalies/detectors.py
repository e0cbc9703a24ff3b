"""The three core anomaly detectors: volume per user, uniformity per movie and volume per day.

Each detector computes z-scores across its groups and returns every group with a flag. The score
and flag are null when there are fewer than two groups or the variance across groups is zero.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.times import utc_date
from cabinreel.operators.histogram import histogram
from cabinreel.operators.scoring import with_z_score
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize, written_copy
from cabinreel.sources.tables import read_table
from cabinreel.sources.warehouse import Warehouse

Z_SCORE_THRESHOLD = 3.0
MIN_RATINGS_FOR_STDDEV = 10

_FLAG_COLUMN_BY_DETECTOR = {
    "user_volume": "is_anomaly",
    "uniform_ratings": "is_suspicious",
    "daily_volume": "is_anomaly",
}


def count_ratings(ratings: DataFrame, group_col: Column | str) -> DataFrame:
    """Count the non-null ratings in each group as `rating_count`."""
    return ratings.groupBy(group_col).agg(F.count("rating").alias("rating_count"))


def score_user_volume(
    ratings: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Flag users with an unusually high or low rating count."""
    return flag_z_score_outliers(
        count_ratings(ratings, "user_id"), "rating_count", z_threshold
    )


def score_daily_volume(
    ratings: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Flag UTC days with unusually high or low volume. Null timestamps form their own group."""
    daily_counts = count_ratings(ratings, utc_date().alias("date"))
    return flag_z_score_outliers(daily_counts, "rating_count", z_threshold)


def flag_z_score_outliers(
    df: DataFrame, column: str, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Add a column's `z_score`, and set `is_anomaly` where its magnitude exceeds the threshold."""
    return with_z_score(df, column).withColumn(
        "is_anomaly", F.abs("z_score") > z_threshold
    )


def score_uniformity(
    summary: DataFrame,
    min_ratings: int = MIN_RATINGS_FOR_STDDEV,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Flag movies whose ratings have an unusually low standard deviation.

    `variance_z_score` scores the standard deviation of a movie's ratings, not their variance.
    """
    eligible = summary.filter(F.col("rating_count") >= min_ratings).select(
        "movie_id", "rating_count", "avg_rating", "rating_stddev"
    )
    scored = with_z_score(eligible, "rating_stddev", "variance_z_score")
    return scored.withColumn("is_suspicious", F.col("variance_z_score") < -z_threshold)


def list_suspicious_movies(
    uniformity_scores: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the movies flagged by `score_uniformity` that exist in `movies`, with their titles."""
    flagged = uniformity_scores.filter("is_suspicious").drop("is_suspicious")
    return movies.select("movie_id", "title").join(flagged, "movie_id")


def write_scores(
    warehouse: Warehouse, ratings: DataFrame, summary: DataFrame
) -> dict[str, DataFrame]:
    """Publish one table of scores per detector."""
    scores = {
        "user_volume": score_user_volume(ratings),
        "uniform_ratings": score_uniformity(summary),
        "daily_volume": score_daily_volume(ratings),
    }
    return warehouse.publish_all("anomalies", scores)


def summarize_flags(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Return the total group count, flagged count and flagged share for each detector."""
    counts = (
        scores[detector].select(
            F.lit(detector).alias("detector"),
            F.count("*").alias("total"),
            F.count_if(flag_col).alias("flagged"),
        )
        for detector, flag_col in _FLAG_COLUMN_BY_DETECTOR.items()
    )
    report = reduce(DataFrame.unionByName, counts)
    return report.withColumn("flagged_share", F.try_divide("flagged", "total"))


def user_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's rating count to detect bot-like accounts."""
    return score_user_volume(silver_ratings(spark, data_dir)).orderBy(
        F.desc("z_score"), "user_id"
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's rating count to detect spikes."""
    return score_daily_volume(silver_ratings(spark, data_dir)).orderBy(
        F.desc("z_score"), "date"
    )


def uniform_rating_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rating spread of each movie with enough ratings to detect unusual uniformity."""
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return score_uniformity(summary).orderBy("variance_z_score", "movie_id")


def suspicious_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies with unusually uniform ratings, with their titles, for manual review."""
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return list_suspicious_movies(
        score_uniformity(summary), read_table(spark, data_dir, "movies")
    )


def anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scores of the three core detectors and report how many groups each one flags."""
    ratings = written_copy(silver_ratings(spark, data_dir))
    scores = write_scores(
        Warehouse(spark, output_dir), ratings, summarise_movies(ratings)
    )
    return summarize_flags(scores)


def user_activity_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build an equal-width histogram of the number of ratings per user."""
    user_counts = count_ratings(silver_ratings(spark, data_dir), "user_id")
    return histogram(user_counts, "rating_count", bins, "user_count")
