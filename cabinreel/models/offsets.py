"""Movie ratings adjusted for user rating bias.

The model is `rating = mean + user offset + movie offset`, fitted by ridge regression. User offsets
can be expressed in terms of movie offsets, which leaves a linear system in the movie offsets.
It is solved by the matrix-free conjugate gradient method, with one row per movie.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.block_graph import BlockGraph, Hop
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize, written_copy
from cabinreel.sources.schemas import RATING_KEY

_STEPS_PER_CHECKPOINT = 8
_MIN_ERROR = 1e-10


class _NormalEquations:
    """The normal equations for the movie offsets, implemented on the ratings graph."""

    def __init__(self, ratings: DataFrame, penalty: float):
        edges = written_copy(
            ratings.filter(all_not_null("rating")).select(*RATING_KEY, "rating")
        )
        self._graph = BlockGraph(edges, *RATING_KEY, "rating")
        self._penalty = penalty
        self.mean = edges.agg(F.avg("rating")).first()[0] or 0.0

    def start(self) -> DataFrame:
        """Return the initial state per movie: a zero offset, `residual`, `diagonal`, `row_sum`."""
        mean, penalty = self.mean, self._penalty
        user_leverage_and_bias = Hop(
            lambda _, ratings: [ratings - mean],
            lambda sums, counts: [1 / (counts + penalty), sums[0] / (counts + penalty)],
        )
        movie_totals = Hop(
            lambda users, ratings: [ratings, users[0], ratings - mean - users[1]],
            lambda sums, counts: [counts, *sums],
        )
        return self._graph.propagate(
            self._graph.nodes("movie_id").select("movie_id"),
            [user_leverage_and_bias, movie_totals],
            ["ratings", "stars", "leverage", "residual"],
        ).selectExpr(
            "movie_id",
            "bigint(ratings) AS rating_count",
            "stars / ratings AS avg_rating",
            f"{penalty}D + ratings - leverage AS diagonal",
            f"{penalty}D * (1 + leverage) AS row_sum",
            "residual",
            "0D AS movie_offset",
            "0D AS direction",
        )

    def multiply(self, state: DataFrame) -> DataFrame:
        """Add `image`, the product of the system matrix and the `direction` vector."""
        penalty = self._penalty
        hops = [Hop(finish=lambda sums, counts: sums / (counts + penalty)), Hop()]
        user_term = self._graph.propagate(
            state.select("movie_id", "direction"), hops, ["absorbed"]
        )
        product = F.expr(f"(rating_count + {penalty}D) * direction - absorbed")
        return (
            state.join(user_term, "movie_id")
            .withColumn("image", product)
            .drop("absorbed")
        )


def debias_movies(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
    max_steps: int = 500,
) -> DataFrame:
    """Return each rated movie's raw mean and `adjusted_rating` (global mean plus movie offset).

    `tolerance` is relative and guaranteed for every movie. The matrix is diagonally dominant with
    no positive off-diagonal entries, so the error is bounded by `max(|residual| / row_sum)`.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the offsets are not unique")
    system = _NormalEquations(ratings, penalty)
    adjusted = f"{system.mean!r}D + movie_offset"
    state = materialize(system.start())
    previous_norm_sq = float("inf")
    for step in range(1, max_steps + 1):
        norm_sq, error_bound, scale = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "max(abs(residual) / row_sum)",
            f"min(abs({adjusted}))",
        ).first()
        if error_bound is None or error_bound <= max(tolerance * scale, _MIN_ERROR):
            return state.selectExpr(
                "movie_id",
                "rating_count",
                "avg_rating",
                f"{adjusted} AS adjusted_rating",
            )
        direction = F.expr(
            f"residual / diagonal + {norm_sq / previous_norm_sq!r}D * direction"
        )
        persist_fn = written_copy if step % _STEPS_PER_CHECKPOINT == 0 else materialize
        state = persist_fn(system.multiply(state.withColumn("direction", direction)))
        step_size = norm_sq / state.selectExpr("sum(direction * image)").first()[0]
        state = state.withColumns(
            {
                "movie_offset": F.expr(f"movie_offset + {step_size!r}D * direction"),
                "residual": F.expr(f"residual - {step_size!r}D * image"),
            }
        )
        previous_norm_sq = norm_sq
    raise RuntimeError(f"the movie offsets did not converge in {max_steps} steps")


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating an average user would give each movie, correcting for user bias."""
    return debias_movies(silver_ratings(spark, data_dir))
