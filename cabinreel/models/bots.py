"""Anomaly scores for detecting bot accounts.

There are no bot labels, so the model describes baseline behaviour: a multivariate normal
distribution over four signals, refitted iteratively with outliers excluded.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.stars import clip_rating
from cabinreel.operators.scoring import sample_stddev
from cabinreel.operators.skew import SkewJoin
from cabinreel.operators.totals import with_totals
from cabinreel.plans.layers.silver import silver_ratings, silver_tags
from cabinreel.runtime.lineage import materialize, written_copy

SIGNALS = ("volume", "pace", "spread", "disagreement")

# Low volume, pace or disagreement is harmless, but always giving the same rating is suspicious.
_SUSPICIOUS_IF_LOW = ("spread",)
# Pseudo-count that shrinks spread and disagreement towards the median for small samples.
_PRIOR_RATINGS = 10
# Standard deviation floor, so tiny differences are not flagged when a signal barely varies.
_MIN_DEVIATION = 0.05


class _BaselineStats(NamedTuple):
    """The mean and covariance of the signals of typical accounts."""

    mean: np.ndarray
    covariance: np.ndarray

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a row's signals from the baseline."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        return F.sqrt(
            F.expr(" + ".join(f"pow({self._along(row)}, 2)" for row in whitening))
        )

    def strongest_signal(self) -> Column:
        """Return the name of the signal with the largest z-score in its suspicious direction."""
        scaling = np.diag(np.diag(self.covariance) ** -0.5)
        scores = ", ".join(
            f"struct(abs({self._along(row)}), '{name}' AS name)"
            for name, row in zip(SIGNALS, scaling)
        )
        return F.expr(f"greatest({scores}).name")

    def _along(self, weights: np.ndarray) -> str:
        """Build SQL for a weighted sum of the signals' deviations in the suspicious direction."""
        terms = []
        for weight, name, mean in zip(weights.tolist(), SIGNALS, self.mean.tolist()):
            clamp_fn = "least" if name in _SUSPICIOUS_IF_LOW else "greatest"
            terms.append(f"{weight!r}D * {clamp_fn}({name} - {mean!r}D, 0D)")
        return " + ".join(terms)


def compute_behaviour_features(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute `rating_count`, `rating_stddev`, `mean_disagreement` and `peak_per_minute` per user.

    Disagreement is the absolute difference from the mean of a movie's other ratings. The peak is
    the most movies rated or tagged in one clock minute, so tag-only accounts also get a row.
    `ratings` should be materialized.
    """
    clipped_rating = F.when(F.isnotnull("rating"), clip_rating(F.col("rating")))
    ratings = ratings.withColumn("rating", clipped_rating)
    movie_totals = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("raters"), F.sum("rating").alias("stars")
    )
    disagreement = F.expr("abs(rating - try_divide(stars - rating, raters - 1))")
    user_stats = (
        SkewJoin(ratings, "movie_id")
        .look_up(ratings, movie_totals)
        .groupBy("user_id")
        .agg(
            F.count("rating").alias("rating_count"),
            sample_stddev("rating").alias("rating_stddev"),
            F.avg(disagreement).alias("mean_disagreement"),
        )
    )
    minute = F.floor(F.unix_seconds("ts") / 60).alias("minute")
    peak_rates = (
        ratings.unionByName(tags, allowMissingColumns=True)
        .groupBy("user_id", minute)
        .agg(F.count_distinct("movie_id").alias("movies"))
        .groupBy("user_id")
        .agg(F.expr("max(if(minute IS NULL, 0, movies)) AS peak_per_minute"))
    )
    return user_stats.join(peak_rates, "user_id", "right").fillna({"rating_count": 0})


def score_accounts(
    features: DataFrame, threshold: float = 7.0, iterations: int = 3
) -> DataFrame:
    """Add a `bot_score` from 0 to 1, the `strongest_signal` behind it, and `is_suspect`.

    When the distance exceeds `threshold`, the score exceeds 0.5 and the account is flagged.
    """
    accounts = materialize(_with_signals(materialize(features)))
    baseline = _initial_baseline(accounts)
    for _ in range(iterations):
        baseline = (
            _fit_baseline(accounts.filter(baseline.distance() <= threshold)) or baseline
        )
    return accounts.withColumn("distance", baseline.distance()).select(
        *features.columns,
        F.expr(f"distance / (distance + {threshold}D) AS bot_score"),
        baseline.strongest_signal().alias("strongest_signal"),
        (F.col("distance") > threshold).alias("is_suspect"),
    )


def _with_signals(features: DataFrame) -> DataFrame:
    def shrink_deviation(metric: str) -> str:
        median = f"coalesce(usual_{metric}, 0)"
        weight = f"rating_count / (rating_count + {_PRIOR_RATINGS})"
        return f"{weight} * coalesce({metric} - {median}, 0)"

    medians = {
        f"usual_{metric}": F.percentile_approx(metric, 0.5)
        for metric in ("rating_stddev", "mean_disagreement")
    }
    return with_totals(features, **medians).selectExpr(
        *features.columns,
        "ln(1 + rating_count) AS volume",
        "ln(1 + peak_per_minute) AS pace",
        f"{shrink_deviation('rating_stddev')} AS spread",
        f"{shrink_deviation('mean_disagreement')} AS disagreement",
    )


def _initial_baseline(accounts: DataFrame) -> _BaselineStats:
    """Estimate the baseline from medians and IQRs, which are robust even to a large bot farm."""
    exprs = (f"percentile_approx({name}, array(0.25, 0.5, 0.75))" for name in SIGNALS)
    q1, median, q3 = np.array(
        [q or [0.0] * 3 for q in accounts.selectExpr(*exprs).first()]
    ).T
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return _BaselineStats(median, np.diag(((q3 - q1) / 1.349) ** 2 + _MIN_DEVIATION**2))


def _fit_baseline(accounts: DataFrame) -> _BaselineStats | None:
    means = ", ".join(f"avg({name})" for name in SIGNALS)
    covariances = ", ".join(f"covar_pop({a}, {b})" for a in SIGNALS for b in SIGNALS)
    mean, flat_cov = accounts.selectExpr(
        f"array({means})", f"array({covariances})"
    ).first()
    if mean[0] is None:
        return None
    floor = np.eye(len(SIGNALS)) * _MIN_DEVIATION**2
    return _BaselineStats(np.array(mean), np.reshape(flat_cov, floor.shape) + floor)


def bot_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bot score per account, combining volume, pace, spread and disagreement."""
    ratings = written_copy(silver_ratings(spark, data_dir))
    return score_accounts(
        compute_behaviour_features(ratings, silver_tags(spark, data_dir))
    )
