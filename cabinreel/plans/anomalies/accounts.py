"""Detect automated or coordinated accounts and measure their impact on the results."""

from decimal import Decimal
from math import isqrt, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.stars import GEMS, HiddenGemRule
from cabinreel.operators.components import connected_components
from cabinreel.operators.copies import find_duplicate_sets
from cabinreel.operators.overlap import count_cooccurrences
from cabinreel.operators.set_similarity import find_similar_sets
from cabinreel.operators.skew import SkewJoin
from cabinreel.plans.anomalies.detectors import (
    Z_SCORE_THRESHOLD,
    count_ratings,
    score_user_volume,
)
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize, written_copy
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.sources.tables import read_table


class _ScreeningRound(NamedTuple):
    """The mean, standard deviation and inclusive inlier bounds of rating counts in one round."""

    mean: float
    deviation: float
    lowest: int
    highest: int


def find_outliers_iteratively(
    ratings: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Iteratively remove users with outlier rating counts and return each with its `round_no`.

    Users with the same count get the same result, so each iteration scans only a frequency table
    of the counts and collects a single row.
    """
    user_counts = materialize(count_ratings(ratings, "user_id"))
    frequencies = materialize(
        user_counts.groupBy("rating_count").agg(F.count("*").alias("users"))
    )
    rounds: list[_ScreeningRound] = []
    is_inlier = F.lit(True)
    while stats := _next_screening_round(frequencies.filter(is_inlier), z_threshold):
        rounds.append(stats)
        is_inlier = F.expr(f"rating_count BETWEEN {stats.lowest} AND {stats.highest}")
    when_clauses = [
        f"WHEN rating_count NOT BETWEEN {stats.lowest} AND {stats.highest} THEN struct({round_no},"
        f" (rating_count - {stats.mean!r}D) / {stats.deviation!r}D)"
        for round_no, stats in enumerate(rounds, start=1)
    ]
    case_expr = F.expr(f"CASE {' '.join(when_clauses)} END" if when_clauses else "NULL")
    return (
        user_counts.filter(~is_inlier)
        .withColumn("verdict", case_expr.cast("struct<round_no: int, z_score: double>"))
        .select("user_id", "rating_count", "verdict.*")
    )


def _next_screening_round(
    frequencies: DataFrame, z_threshold: float
) -> _ScreeningRound | None:
    """Return the next round's statistics and exact bounds, or None if there are no outliers."""
    aggregates = frequencies.selectExpr(
        "sum(users)",
        "sum(users * rating_count)",
        "sum(cast(users * rating_count AS decimal(38, 0)) * rating_count)",
        "min(rating_count)",
        "max(rating_count)",
    ).first()
    n, total, sum_squares, min_count, max_count = (
        int(value or 0) for value in aggregates
    )
    if min_count == max_count:
        return None
    scaled_variance = n * sum_squares - total**2
    z_numerator, z_denominator = Decimal(str(z_threshold)).as_integer_ratio()
    # A count is an inlier if |n * count - total| <= scaled_margin.
    scaled_margin = isqrt(
        z_numerator**2 * n * scaled_variance // (z_denominator**2 * (n - 1))
    )
    lower = max(min_count, -((scaled_margin - total) // n))
    upper = min(max_count, (total + scaled_margin) // n)
    if (lower, upper) == (min_count, max_count):
        return None
    return _ScreeningRound(
        total / n, sqrt(scaled_variance / (n * (n - 1))), lower, upper
    )


def compare_without_flagged(
    ratings: DataFrame,
    z_threshold: float = Z_SCORE_THRESHOLD,
    rule: HiddenGemRule = GEMS,
) -> DataFrame:
    """Compare count, mean and gem status with and without flagged users, for movies they rated."""
    ratings = written_copy(ratings.select(*RATING_KEY, "rating"))
    flagged = materialize(score_user_volume(ratings, z_threshold).filter("is_anomaly"))
    clean_rating = F.when(F.isnull("is_anomaly"), F.col("rating"))
    return (
        SkewJoin(ratings, "user_id")
        .look_up(ratings, flagged.select("user_id", "is_anomaly"), "left")
        .groupBy("movie_id")
        .agg(
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.count(clean_rating).alias("clean_count"),
            F.avg(clean_rating).alias("clean_avg_rating"),
        )
        .filter("clean_count < rating_count")
        .withColumn("was_gem", rule.holds())
        .withColumn("is_gem", rule.holds("clean_count", "clean_avg_rating"))
    )


def find_rings(
    ratings: DataFrame, min_movies: int = 5, max_gap_s: int = 60
) -> DataFrame:
    """Cluster users who rated at least `min_movies` identically within `max_gap_s` of each other.

    Accounts with identical histories are linked to each other and share all other neighbours.
    Only one representative is compared, so duplicates are counted without generating every pair.
    """
    events = written_copy(
        ratings.filter(all_not_null("rating", "ts")).selectExpr(
            *RATING_KEY, "rating", "unix_seconds(ts) AS time"
        )
    )
    accounts = find_duplicate_sets(
        events, "user_id", ["movie_id", "rating", "time"], min_movies
    )
    representatives = accounts.filter("user_id = representative").select(
        "user_id", "copies"
    )
    candidates = SkewJoin(events, "user_id").look_up(
        events, representatives, "left_semi"
    )
    # Spark repartitions on its own for a double join key, so join on its collision-free hash.
    candidates = candidates.withColumn("rating", F.xxhash64("rating"))
    cooccurrences = count_cooccurrences(
        candidates,
        "user_id",
        ["movie_id", "rating"],
        min_movies,
        within=("time", max_gap_s),
    )
    partners = materialize(
        cooccurrences.selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (user_id, representative)"
        )
    )
    external_partner_counts = (
        SkewJoin(partners, "user_id")
        .join(partners, representatives)
        .groupBy("representative")
        .agg(F.sum("copies").alias("others"))
    )
    partner_counts = (
        SkewJoin(accounts, "representative")
        .look_up(accounts, external_partner_counts, "left")
        .selectExpr(
            "user_id AS node", "copies - 1 + coalesce(others, 0) AS partner_count"
        )
    )
    edges = partners.unionByName(accounts.select("user_id", "representative"))
    return (
        connected_components(edges, "user_id", "representative")
        .join(partner_counts, "node")
        .selectExpr(
            "node AS user_id",
            "component AS ring_id",
            "size AS ring_size",
            "partner_count",
        )
    )


def find_clones(
    events: DataFrame, min_similarity: float = 0.8, min_movies: int = 20
) -> DataFrame:
    """Find pairs of active users by Jaccard similarity of rated movies, with no false negatives."""
    pairs = find_similar_sets(events, "user_id", "movie_id", min_similarity, min_movies)
    return pairs.toDF("user_a", "user_b", "shared_movies", "similarity")


def repeated_volume_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-volume raters iteratively, so that extreme outliers do not mask smaller ones."""
    return find_outliers_iteratively(silver_ratings(spark, data_dir))


def flagged_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how excluding users flagged for rating volume would affect each movie they rated."""
    return compare_without_flagged(silver_ratings(spark, data_dir))


def lockstep_rater_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly rate the same movies identically within a minute."""
    return find_rings(silver_ratings(spark, data_dir))


def approx_clone_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts that rated nearly the same set of movies."""
    return find_clones(read_table(spark, data_dir, "ratings"))
