"""Entity resolution for movies listed under more than one id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.stars import GEMS, HiddenGemRule
from cabinreel.functions.text import normalize_text
from cabinreel.operators.components import connected_components
from cabinreel.operators.skew import SkewJoin
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import clean_ratings
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.tables import read_table


def group_duplicates(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components of movies that share a normalised title, IMDb id or TMDb id.

    Movies that share a match key are linked to the lowest id among them rather than pairwise, so
    a common title produces only one edge per movie.
    """
    match_keys = materialize(
        movies.join(links, "movie_id", "left")
        .select(
            "movie_id",
            normalize_text("title").alias("title"),
            F.col("imdb_id").cast("string"),
            F.col("tmdb_id").cast("string"),
        )
        .unpivot("movie_id", None, "trait", "value")
        .dropna()
    )
    duplicate_keys = (
        match_keys.groupBy("trait", "value")
        .agg(F.min("movie_id").alias("first_id"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = SkewJoin(match_keys, "trait", "value").join(match_keys, duplicate_keys)
    return connected_components(edges, "movie_id", "first_id").selectExpr(
        "node AS movie_id", "component AS group_id", "size AS group_size"
    )


def merge_duplicate_ratings(
    events: DataFrame, groups: DataFrame, rule: HiddenGemRule = GEMS
) -> DataFrame:
    """Compute metrics for each group from `group_duplicates`, with one rating per user and group.

    `gem_listings` counts the group's ids that qualify as gems individually. Ratings split across
    ids can make a popular movie look like a gem, or leave a real gem below the minimum count.
    """
    matched_events = materialize(SkewJoin(events, "movie_id").join(events, groups))
    gem_counts = (
        summarise_movies(clean_ratings(matched_events))
        .join(groups, "movie_id")
        .groupBy("group_id", "group_size")
        .agg(F.count_if(rule.holds()).alias("gem_listings"))
    )
    merged_ratings = clean_ratings(
        matched_events.withColumn("movie_id", F.col("group_id"))
    )
    group_metrics = summarise_movies(merged_ratings).select(
        F.col("movie_id").alias("group_id"),
        "rating_count",
        "avg_rating",
        rule.holds().alias("is_gem"),
    )
    return gem_counts.join(group_metrics, "group_id")


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate movie listings, whose ratings are split across ids."""
    movies, links = (
        read_table(spark, data_dir, table) for table in ("movies", "links")
    )
    return group_duplicates(movies, links)


def pooled_duplicate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating count, mean and gem status per duplicate group after merging its ratings."""
    events = read_table(spark, data_dir, "ratings")
    return merge_duplicate_ratings(events, duplicate_movie_groups(spark, data_dir))
