"""Minimum-covariance-determinant estimates for any number of groups at once, in SQL alone.

The estimate is the mean and covariance of the half of a group's points whose covariance has the
least determinant. It is approached by concentration steps (Rousseeuw and Van Driessen, 1999):
keep the half nearest to the estimate, and estimate again. They start both from the medians and
from the plain mean, and the lesser determinant wins.

The identity matrix is added to every covariance (after Boudt and others, 2020), so features must
come in units below which a difference is no matter. A constant feature or a flood of equal points
then leaves nothing singular.

A step sums the moments of all points by group and by thin shell of distance, and takes shells
from the inside until they hold half of the points, the last one in part. Those sums combine
before the shuffle, so a group may be of any size.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.ranking import top_per_group
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize

_SUPPORT_FRACTION = 0.5
_INLIER_FRACTION = 0.975
_SHELLS_PER_LOG = 32


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which this share of normal points lies (Wilson and Hilferty)."""
    return degrees * _wilson_hilferty_distribution(degrees).inv_cdf(share) ** 3


def _wilson_hilferty_distribution(degrees: int) -> NormalDist:
    variance = 2 / (9 * degrees)
    return NormalDist(1 - variance, variance**0.5)


class RobustCovariance:
    """Estimates over the columns `features`, for each `cell` of points within a `family` of cells.

    Both are bigint keys, and no family has the key of a cell. A cell's estimate leans on that of
    its whole family as on `prior_points` further points, so that a tiny cell cannot vouch for
    itself. Steps end when no log determinant falls by more than `tolerance`, or after `max_steps`.
    """

    def __init__(
        self,
        features: Sequence[str],
        prior_points: float = 30,
        tolerance: float = 0.01,
        max_steps: int = 20,
    ):
        self._features = list(features)
        self._prior_points = prior_points
        self._tolerance = tolerance
        self._max_steps = max_steps
        self._axes = range(len(features))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._means = [f"mean_{i}" for i in self._axes]
        self._covariances = [f"cov_{i}_{j}" for i, j in self._pairs]
        self._moments = {
            "n": "1D",
            **{f"sum_{i}": features[i] for i in self._axes},
            **{
                f"sum_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in self._pairs
            },
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Per `cell`: `mean_<i>`, `cov_<i>_<j>` and its inverse. `points` should be stored."""
        in_both = "explode(array(cell, family)) AS cell"
        points = points.selectExpr(in_both, "family", *self._features)
        by_cell = SkewJoin(points, "cell")
        tightest = top_per_group(
            self._concentrate(points), ["cell"], ["log_det", "start"], 1
        )
        # Half of the points give a robust but noisy estimate; all its inliers give a better one.
        inliers = by_cell.look_up(points, tightest.drop("family")).filter(
            f"{self.squared_distance()} <= {chi_square_quantile(_INLIER_FRACTION, len(self._axes))}D"
        )
        sums = inliers.groupBy("cell", "family").agg(*self._sums())
        estimates = materialize(
            self._estimate(sums, _INLIER_FRACTION, "cell", "family", "n")
        )
        return materialize(self._invert(self._lean_on_families(estimates)))

    def squared_distance(self) -> str:
        """SQL for the squared Mahalanobis distance of a point that is joined with its estimate."""
        gaps = [f"({name} - {mean})" for name, mean in zip(self._features, self._means)]
        terms = (
            f"{1 + (i < j)} * inv_{i}_{j} * {gaps[i]} * {gaps[j]}"
            for i, j in self._pairs
        )
        return f"abs({' + '.join(terms)})"

    def _concentrate(self, points: DataFrame) -> DataFrame:
        """The estimate at which the steps from each `start` come to rest."""
        trials = points.withColumn("start", F.explode(F.lit([0, 1])))
        by_trial = SkewJoin(trials, "cell", "start")
        estimates = materialize(self._invert(self._starts(points)))
        for _ in range(self._max_steps):
            placed = by_trial.look_up(trials, estimates.drop("family"))
            estimates = materialize(self._invert(self._nearest_half(placed)))
            gain = estimates.selectExpr("max(abs(log_det - log_det_before))").first()[0]
            if (gain or 0) <= self._tolerance:
                break
        return estimates

    def _starts(self, points: DataFrame) -> DataFrame:
        # Rounding bounds the number of distinct values that an exact median has to count.
        medians = [f"median(rint({name} * 4) / 4)" for name in self._features]
        ball = [*medians, *(f"{int(i == j)}D" for i, j in self._pairs)]
        names = self._features
        plain = [f"avg({name})" for name in names] + [
            f"avg({names[i]} * {names[j]}) - avg({names[i]}) * avg({names[j]}) + {int(i == j)}"
            for i, j in self._pairs
        ]
        both = f"array(array({', '.join(ball)}), array({', '.join(plain)})) AS starts"
        columns = enumerate([*self._means, *self._covariances])
        return (
            points.groupBy("cell")
            .agg(F.expr(both))
            .selectExpr("cell", "posexplode(starts) AS (start, values)")
            .selectExpr(
                "cell",
                "start",
                *(f"values[{place}] AS {name}" for place, name in columns),
            )
        )

    def _nearest_half(self, placed: DataFrame) -> DataFrame:
        trial = ("cell", "family", "start", "log_det_before")
        shell = f"floor({_SHELLS_PER_LOG} * log1p({self.squared_distance()})) AS shell"
        within = f"PARTITION BY {', '.join(trial)}"
        wanted = f"{_SUPPORT_FRACTION}D * sum(n) OVER ({within}) - sum(n) OVER ({within} ORDER BY shell) + n"
        sums = (
            placed.withColumn("log_det_before", F.col("log_det"))
            .groupBy(*trial, F.expr(shell))
            .agg(*self._sums())
            .withColumn("taken", F.expr(f"least(greatest(({wanted}) / n, 0), 1)"))
            .groupBy(*trial)
            .agg(*(F.expr(f"sum(taken * {name}) AS {name}") for name in self._moments))
        )
        return self._estimate(sums, _SUPPORT_FRACTION, *trial)

    def _sums(self) -> list:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]

    def _estimate(self, sums: DataFrame, share: float, *kept: str) -> DataFrame:
        """Means and covariances, widened as only the inner `share` of the points was summed."""
        degrees = len(self._axes) + 2
        cut = chi_square_quantile(share, len(self._axes))
        widening = share / _wilson_hilferty_distribution(degrees).cdf(
            (cut / degrees) ** (1 / 3)
        )
        covariances = (
            f"{widening}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {int(i == j)} AS {name}"
            for (i, j), name in zip(self._pairs, self._covariances)
        )
        means = (f"sum_{i} / n AS mean_{i}" for i in self._axes)
        return sums.selectExpr(*kept, *means, *covariances)

    def _lean_on_families(self, estimates: DataFrame) -> DataFrame:
        values = [*self._means, *self._covariances]
        prior = f"{self._prior_points}D"
        families = estimates.filter("cell = family").selectExpr(
            "family", *(f"{name} AS family_{name}" for name in values)
        )
        blends = (
            f"(n * {v} + {prior} * family_{v}) / (n + {prior}) AS {v}" for v in values
        )
        return (
            SkewJoin(estimates, "family")
            .look_up(estimates.filter("cell <> family"), families)
            .selectExpr("cell", *blends)
        )

    def _invert(self, estimates: DataFrame) -> DataFrame:
        """Add `inv_<i>_<j>` and `log_det`. Sweeping every axis leaves the negative inverse."""
        rows = (
            ", ".join(f"cov_{min(i, j)}_{max(i, j)}" for j in self._axes)
            for i in self._axes
        )
        matrix = f"array(array({'), array('.join(rows)}))"
        swept = """
            CASE WHEN i = k AND j = k THEN -1 / value
                WHEN i = k OR j = k THEN value / so_far.m[k][k]
                ELSE value - so_far.m[i][k] * so_far.m[k][j] / so_far.m[k][k] END
        """
        sweeps = f"""
            aggregate(
                sequence(0, {self._axes[-1]}),
                struct({matrix} AS m, 0D AS log_det),
                (so_far, k) -> struct(
                    transform(so_far.m, (row, i) -> transform(row, (value, j) -> {swept})) AS m,
                    so_far.log_det + ln(so_far.m[k][k]) AS log_det
                )
            )
        """
        inverse = (f"-m[{i}][{j}] AS inv_{i}_{j}" for i, j in self._pairs)
        solved = estimates.selectExpr("*", f"inline(array({sweeps}))")
        return solved.selectExpr("* EXCEPT (m)", *inverse)
