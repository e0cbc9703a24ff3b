"""Personalized recommendations from movie rankings for audiences with similar taste.

Each user is assigned to the audience of their preferred genre: high ratings count for a movie's
genres and low ratings against. A movie's score in an audience is the share of all users who like
it, multiplied by its lift in that audience. Every movie is ranked for every audience, and each
user's ranking is scanned only deep enough to find the requested number of unrated movies. The
results are therefore exact, and the cost is proportional to the number of ratings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.genres import STANDARD_GENRES, genre_bitmask
from cabinreel.functions.stars import clip_rating, is_liked
from cabinreel.models.training_data import hold_out_newest
from cabinreel.operators.ranking import number_rows
from cabinreel.operators.skew import SkewJoin
from cabinreel.operators.totals import cross_join_scalars, with_totals
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize, written_copy
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.sources.tables import read_table

# Rating a movie implies interest in its genres, unless the rating is below this value.
_NEUTRAL_RATING = 2.0
# Pseudo-count that shrinks the lift towards 1 for movies with few likes.
_PRIOR_LIKES = 20
# Number of ranking positions that fit in one 64-bit bitmask.
_RANKING_PAGE_SIZE = 64


def recommend(training: DataFrame, movies: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend each user `top_k` catalogue movies that others have rated and they have not.

    `training` must contain materialized, non-null ratings.
    """
    users = written_copy(assign_audiences(training, movies))
    history = written_copy(
        SkewJoin(training, "user_id")
        .look_up(training.select(*RATING_KEY, is_liked().alias("is_liked")), users)
        .withColumn("depth", F.col("rated") + top_k)
        .drop("rated")
    )
    depths = users.selectExpr("user_id", "audience", f"rated + {top_k} AS depth")
    max_depth = depths.agg(F.max("depth")).first()[0] or 0
    rankings = written_copy(
        _rank_movies_by_audience(history, users, movies).filter(
            F.col("place") < max_depth
        )
    )
    row_count = rankings.count()
    rated = SkewJoin(history, "audience", "movie_id").look_up(
        history, rankings, size=row_count
    )
    unrated = _find_unrated_positions(depths, rated.filter("place < depth"), top_k)
    recommended = SkewJoin(unrated, "audience", "place").look_up(
        unrated, rankings, size=row_count
    )
    return recommended.select("user_id", "rank", "movie_id", "score")


def _find_unrated_positions(
    users: DataFrame, rated: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's first `top_k` ranking positions not in `rated`, with their `rank`.

    Uses one row per user and ranking page, up to their `depth`, with a bitmask of rated positions.
    """
    bitmasks = rated.groupBy(
        "user_id", F.expr(f"place div {_RANKING_PAGE_SIZE} AS page")
    ).agg(F.expr(f"bit_or(shiftleft(1L, int(place % {_RANKING_PAGE_SIZE}))) AS marks"))
    user_window = Window.partitionBy("user_id").orderBy("page")
    preceding_pages = user_window.rowsBetween(Window.unboundedPreceding, -1)
    unrated_before = F.sum(_RANKING_PAGE_SIZE - F.bit_count("marks")).over(
        preceding_pages
    )
    last_bit = f"least(bit_count(marks) + {top_k}, {_RANKING_PAGE_SIZE}) - 1"
    unset_bits = f"filter(sequence(0, {last_bit}), bit -> bit_get(marks, bit) = 0)"
    pages = written_copy(
        users.selectExpr(
            "*", f"explode(sequence(0, (depth - 1) div {_RANKING_PAGE_SIZE})) AS page"
        )
        .join(bitmasks, ["user_id", "page"], "left")
        .fillna({"marks": 0})
        .withColumn("found", F.coalesce(unrated_before, F.lit(0)))
        .filter(F.col("found") < top_k)
        .selectExpr("user_id", "audience", "page", "found", f"{unset_bits} AS free")
    )
    return (
        pages.selectExpr("*", "posexplode(free) AS (position, bit)")
        .selectExpr(
            "user_id",
            "audience",
            "int(found + position + 1) AS rank",
            f"page * {_RANKING_PAGE_SIZE} + bit AS place",
        )
        .filter(F.col("rank") <= top_k)
    )


def assign_audiences(training: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's rating count (`rated`) and preferred genre number (`audience`).

    That is the genre whose approval most exceeds its expected share, in standard deviations.
    """
    genre_ids = range(len(STANDARD_GENRES))
    movie_join = SkewJoin(training, "movie_id")
    genre_masks = movies.select("movie_id", genre_bitmask().alias("bits"))
    user_totals = written_copy(
        movie_join.regroup(movie_join.join(training, genre_masks, "left"), "user_id")
        .fillna({"bits": 0})
        .withColumn("approval", clip_rating(F.col("rating")) - _NEUTRAL_RATING)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rated"),
            F.sum("approval").alias("approval"),
            *(F.expr(f"sum(bit_get(bits, {n})) AS rated_{n}") for n in genre_ids),
            *(
                F.expr(f"sum(bit_get(bits, {n}) * approval) AS approval_{n}")
                for n in genre_ids
            ),
        )
    )
    shares = {f"share_{n}": F.expr(f"sum(rated_{n}) / sum(rated)") for n in genre_ids}
    affinities = ", ".join(
        f"try_divide(approval_{n} - approval * share_{n}, sqrt(share_{n} * (1 - share_{n})))"
        for n in genre_ids
    )
    top_genre = "coalesce(array_position(leanings, array_max(leanings)), 0) AS audience"
    return (
        with_totals(user_totals, **shares)
        .withColumn("leanings", F.expr(f"array({affinities})"))
        .selectExpr("user_id", "rated", top_genre)
    )


def _rank_movies_by_audience(
    history: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the `score` and 0-based rank (`place`) of each rated catalogue movie per audience."""
    like_counts = materialize(
        history.groupBy("movie_id", "audience")
        .agg(F.count_if("is_liked").alias("likes"))
        .join(movies, "movie_id", "left_semi")
    )
    per_audience = like_counts.groupBy("audience").agg(F.sum("likes").alias("given"))
    totals = (
        per_audience.selectExpr(
            "collect_list(struct(*)) AS audiences", "sum(given) AS all_given"
        ),
        users.selectExpr("count(*) AS users"),
    )
    expected = "likes * given / greatest(all_given, 1)"
    lift = f"(coalesce(likes_from[audience], 0) + {_PRIOR_LIKES}) / ({expected} + {_PRIOR_LIKES})"
    per_movie = materialize(
        like_counts.groupBy("movie_id").agg(
            F.sum("likes").alias("likes"),
            F.expr(
                "map_from_entries(collect_list(struct(audience, likes))) AS likes_from"
            ),
        )
    )
    scores = (
        cross_join_scalars(per_movie, *totals)
        .select("*", F.inline("audiences"))
        .selectExpr(
            "audience", "movie_id", f"(likes + 1) / (users + 2) * {lift} AS score"
        )
    )
    ranked = number_rows(scores, ["audience", F.desc("score"), "movie_id"], "place")
    return ranked.withColumn("place", F.col("place") % max(per_movie.count(), 1))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user, holding out their latest rating for evaluation."""
    training, _ = hold_out_newest(silver_ratings(spark, data_dir))
    return recommend(training, read_table(spark, data_dir, "movies"))
