"""Detect movies whose ratings show signs of manipulation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import utc_date
from cabinreel.operators.scoring import with_z_score
from cabinreel.operators.skew import SkewJoin
from cabinreel.operators.totals import with_totals
from cabinreel.plans.anomalies.detectors import (
    MIN_RATINGS_FOR_STDDEV,
    Z_SCORE_THRESHOLD,
)
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize


def score_rating_distributions(
    ratings: DataFrame,
    min_ratings: int = MIN_RATINGS_FOR_STDDEV,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each movie by its total variation `distance` from the global rating distribution.

    The distance is the sum of the positive differences in share, so no rows are needed for rating
    values that a movie never received.
    """
    counts = materialize(
        ratings.filter(all_not_null("rating")).groupBy("movie_id", "rating").count()
    )
    global_counts = counts.groupBy("rating").agg(F.sum("count").alias("uses"))
    global_shares = with_totals(global_counts, all_uses=F.sum("uses")).selectExpr(
        "rating", "uses / all_uses AS usual_share"
    )
    movie_totals = counts.groupBy("movie_id").agg(F.sum("count").alias("rating_count"))
    eligible = movie_totals.filter(F.col("rating_count") >= min_ratings)
    distances = (
        SkewJoin(counts, "rating")
        .look_up(SkewJoin(counts, "movie_id").look_up(counts, eligible), global_shares)
        .groupBy("movie_id", "rating_count")
        .agg(
            F.expr("sum(greatest(count / rating_count - usual_share, 0D)) AS distance")
        )
    )
    scored = with_z_score(distances, "distance")
    return scored.withColumn("is_suspicious", F.col("z_score") > z_threshold)


def find_rating_shifts(
    ratings: DataFrame, min_ratings: int = 10, min_shift: float = 1.5
) -> DataFrame:
    """Find days when a movie's mean rating differs from its prior mean by at least `min_shift`.

    Both means must be based on at least `min_ratings` ratings.
    """
    daily_totals = (
        ratings.filter(all_not_null("rating", "ts"))
        .groupBy("movie_id", utc_date().alias("date"))
        .agg(F.count("*").alias("day_count"), F.sum("rating").alias("day_sum"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy("date")
    prior_window = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_totals.withColumn("day_mean", F.expr("day_sum / day_count"))
        .withColumn("prior_count", F.sum("day_count").over(prior_window))
        .withColumn(
            "prior_mean", F.sum("day_sum").over(prior_window) / F.col("prior_count")
        )
        .filter(F.least("day_count", "prior_count") >= min_ratings)
        .filter(F.abs(F.expr("day_mean - prior_mean")) >= min_shift)
        .drop("day_sum")
    )


def rating_shape_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movies with an anomalous rating distribution, such as near-unanimous or polarized."""
    return score_rating_distributions(silver_ratings(spark, data_dir))


def rating_raid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when many users rated a movie far above or below its historical mean."""
    return find_rating_shifts(silver_ratings(spark, data_dir))
