"""Alternative catalog selection strategies to compare with the fixed policy."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.genres import STANDARD_GENRES
from cabinreel.functions.stars import is_liked
from cabinreel.operators.coverage import greedy_cover
from cabinreel.operators.skew import SkewJoin
from cabinreel.plans.catalog.policy import DEFAULT_POLICY, CatalogPolicy
from cabinreel.plans.catalog.selection import select_movies
from cabinreel.plans.insights.gems import measure_genre_lift
from cabinreel.plans.insights.genres import rank_genres_by_volume
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize, written_copy
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.sources.tables import read_table


def derive_quotas(
    summary: DataFrame,
    movies: DataFrame,
    volume_slots: int = 76,
    num_niche_genres: int = 2,
    slots_per_niche: int = 2,
) -> DataFrame:
    """Allocate slots to top genres by rating volume, plus a few to genres with high gem lift."""
    top_genres = materialize(rank_genres_by_volume(summary, movies))
    niche_quotas = (
        measure_genre_lift(summary, movies)
        .filter(
            F.col("genre").isin(*STANDARD_GENRES) & (F.col("over_representation") > 1)
        )
        .join(top_genres, "genre", "left_anti")
        .orderBy(F.desc("over_representation"), "genre")
        .limit(num_niche_genres)
        .selectExpr("genre", "'gem_lift' AS basis", f"{slots_per_niche} AS slots")
    )
    volume_quotas = _apportion_slots(top_genres, volume_slots).selectExpr(
        "genre", "'volume' AS basis", "slots"
    )
    return volume_quotas.unionByName(niche_quotas)


def _apportion_slots(top_genres: DataFrame, slots: int) -> DataFrame:
    """Allocate `slots` to a few ranked genres by largest remainder, using integer arithmetic."""
    global_window = Window.partitionBy()
    all_ratings = F.nullif(F.sum("total_ratings").over(global_window), F.lit(0))
    remainder_rank = F.row_number().over(
        global_window.orderBy(F.desc("remainder"), "rank")
    )
    remaining_slots = slots - F.sum("whole").over(global_window)
    return (
        top_genres.withColumn("all_ratings", all_ratings)
        .withColumn("whole", F.expr(f"total_ratings * {slots} div all_ratings"))
        .withColumn("remainder", F.expr(f"total_ratings * {slots} % all_ratings"))
        .withColumn(
            "slots",
            (F.col("whole") + (remainder_rank <= remaining_slots).cast("int")).cast(
                "int"
            ),
        )
        .fillna({"slots": 0})
    )


def maximize_user_coverage(
    ratings: DataFrame, movies: DataFrame, size: int = DEFAULT_POLICY.size
) -> DataFrame:
    """Greedily select from `movies`, each time taking the one liked by the most uncovered users."""
    likes = written_copy(ratings.filter(is_liked()).select(*RATING_KEY))
    matched_likes = SkewJoin(likes, "movie_id").join(
        likes, movies.select("movie_id"), "left_semi"
    )
    selected = greedy_cover(matched_likes, "movie_id", "user_id", size)
    return selected.withColumnsRenamed(
        {"gain": "new_users", "covered": "covered_users"}
    )


def compute_weight_sensitivity(
    summary: DataFrame,
    movies: DataFrame,
    quality_percents: Sequence[int] = (20, 40, 80),
    policy: CatalogPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Select a catalog for each score weighting and count its overlap with the `policy` catalog."""
    variants = [
        replace(
            policy,
            quality_weight=percent / 100,
            popularity_weight=(100 - percent) / 100,
        )
        for percent in quality_percents
    ]
    catalogs = (
        select_movies(summary, movies, variant).withColumns(
            {
                "quality_weight": F.lit(variant.quality_weight),
                "is_policy": F.lit(variant is policy),
            }
        )
        for variant in (policy, *variants)
    )
    return (
        reduce(DataFrame.unionByName, catalogs)
        .withColumn(
            "is_kept", F.bool_or("is_policy").over(Window.partitionBy("movie_id"))
        )
        .groupBy("quality_weight", "is_policy")
        .agg(
            F.count("*").alias("movie_count"),
            F.count_if("is_kept").alias("kept_movies"),
            F.avg("avg_rating").alias("mean_avg_rating"),
            F.median("rating_count").alias("median_rating_count"),
        )
        .orderBy("quality_weight")
    )


def proportional_genre_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive genre quotas for the 80 fill slots from the ratings."""
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return derive_quotas(summary, read_table(spark, data_dir, "movies"))


def catalog_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalog's sensitivity to the 60% quality, 40% popularity weighting."""
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return compute_weight_sensitivity(summary, read_table(spark, data_dir, "movies"))


def catalog_max_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 100 movies to maximize the number of users who like at least one."""
    return maximize_user_coverage(
        silver_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
