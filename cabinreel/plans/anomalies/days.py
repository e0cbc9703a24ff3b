"""Rolling-baseline detection and drill-down for anomalies in daily rating volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import utc_date
from cabinreel.operators.daily_series import fill_missing_days
from cabinreel.plans.anomalies.detectors import (
    Z_SCORE_THRESHOLD,
    count_ratings,
    score_daily_volume,
)
from cabinreel.plans.layers.silver import silver_ratings


def count_by_date(ratings: DataFrame) -> DataFrame:
    """Return the `rating_count` for each UTC `date` that has a non-null rating."""
    return count_ratings(
        ratings.filter(all_not_null("rating", "ts")), utc_date().alias("date")
    )


def score_against_rolling_baseline(
    ratings: DataFrame, window_days: int = 28, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Score each day against the prior `window_days`. The first `window_days` have no baseline."""
    window = Window.orderBy("date").rowsBetween(-window_days, -1)
    has_baseline = F.count("*").over(window) == window_days
    stddev = F.stddev_samp("rating_count").over(window)
    return (
        fill_missing_days(count_by_date(ratings))
        .withColumn(
            "baseline_mean", F.when(has_baseline, F.avg("rating_count").over(window))
        )
        .withColumn(
            "z_score", F.try_divide(F.expr("rating_count - baseline_mean"), stddev)
        )
        .withColumn("is_anomaly", F.abs("z_score") > z_threshold)
    )


def explain_flagged_days(
    ratings: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return the user and movie counts and the top user and movie by volume per flagged date."""
    flagged_dates = (
        score_daily_volume(ratings, z_threshold).filter("is_anomaly").select("date")
    )
    # Broadcast the dates: there are few, and a shuffle would put a high-volume day in one task.
    contributions = (
        ratings.withColumn("date", utc_date())
        .join(F.broadcast(flagged_dates), "date")
        .unpivot(["date", "rating"], ["user_id", "movie_id"], "kind", "id")
        .groupBy("date", "kind", "id")
        .agg(F.count("rating").alias("ratings"))
    )
    agg_exprs = [F.expr("sum(ratings) FILTER (WHERE kind = 'user_id') AS rating_count")]
    for kind in ("user", "movie"):
        agg_filter = f"FILTER (WHERE kind = '{kind}_id' AND ratings > 0)"
        agg_exprs.append(F.expr(f"count(*) {agg_filter} AS {kind}_count"))
        agg_exprs.append(
            F.expr(f"min(struct(-ratings, id, ratings)) {agg_filter} AS top_{kind}")
        )
    return (
        contributions.groupBy("date")
        .agg(*agg_exprs)
        .selectExpr(
            "date",
            "rating_count",
            "user_count",
            "movie_count",
            "top_movie.id AS top_movie_id",
            "top_movie.ratings / rating_count AS top_movie_share",
            "top_user.id AS top_user_id",
            "top_user.ratings / rating_count AS top_user_share",
        )
    )


def rolling_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and outages against the prior four weeks, so that growth does not mask them."""
    return score_against_rolling_baseline(silver_ratings(spark, data_dir))


def spike_day_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether one movie or account drives each day flagged by the daily volume detector."""
    return explain_flagged_days(silver_ratings(spark, data_dir))
