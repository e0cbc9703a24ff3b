"""User profiles and approximate audience metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.genres import distinct_genres, genres_with_rollup
from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.stars import is_liked
from cabinreel.functions.times import epoch_to_timestamp, utc_date, utc_year
from cabinreel.operators.daily_series import fill_missing_days
from cabinreel.operators.scoring import sample_stddev
from cabinreel.operators.skew import SkewJoin
from cabinreel.plans.layers.gold import with_tag_count
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import written_copy
from cabinreel.runtime.sizing import estimate_num_partitions
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.sources.tables import read_table

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many users, has a relative
# error of about 0.8% above that, and is unaffected by row order or duplicates.
SKETCH_LG_NOM_ENTRIES = 14
PERMILLES = (250, 500, 750, 900, 990, 999)


def find_favourite_genres(
    ratings: DataFrame, movies: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return the most common genre among each user's liked movies as `favourite_genre`.

    Users with no likes are omitted. The genre is null if no liked movie has one, e.g. when the ids
    are missing from `movies`. `extra_aggs` defines additional aggregates over a user's liked
    movies. `ratings` should be materialized.
    """
    likes = ratings.filter(is_liked()).select(*RATING_KEY)
    skew_join = SkewJoin(likes, "movie_id")
    genre_likes = (
        skew_join.regroup(skew_join.join(likes, movies, "left"), "user_id")
        .withColumn("genre", F.explode(genres_with_rollup()))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("likes"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )
    favourite = F.expr("min(struct(-likes, genre)) FILTER (WHERE genre IS NOT NULL)")[
        "genre"
    ]
    rollups = (
        F.expr(f"max({name}) FILTER (WHERE genre IS NULL) AS {name}")
        for name in extra_aggs
    )
    return genre_likes.groupBy("user_id").agg(
        favourite.alias("favourite_genre"), *rollups
    )


def profile_users(ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return rating statistics, favourite genre and tag count for each user with a rating."""
    ratings = written_copy(ratings.filter(all_not_null("rating")))
    by_user = ratings.repartition(
        estimate_num_partitions(ratings.sparkSession, ratings.count()), "user_id"
    )
    rating_stats = by_user.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        sample_stddev("rating").alias("rating_stddev"),
        F.min("ts").alias("first_rated"),
        F.max("ts").alias("last_rated"),
    )
    profiles = rating_stats.join(
        find_favourite_genres(ratings, movies), "user_id", "left"
    )
    return with_tag_count(profiles, tags, "user_id")


def estimate_genre_audience(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and UTC year. A null `year` marks the all-time rollup.

    Sketches are built per movie and then merged, so individual ratings are never joined or
    exploded by genre.
    """
    yearly_sketches = (
        events.filter(all_not_null("rating", "epoch_s"))
        .groupBy("movie_id", utc_year(epoch_to_timestamp()).alias("year"))
        .agg(F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("users"))
        .join(movies, "movie_id")
        .withColumn("genre", F.explode(distinct_genres()))
        .groupBy("genre", "year")
        .agg(F.theta_union_agg("users", SKETCH_LG_NOM_ENTRIES).alias("users"))
    )
    grouped = yearly_sketches.groupingSets(
        [["genre", "year"], ["genre"]], "genre", "year"
    )
    return grouped.agg(_estimate_union_size("users").alias("user_count"))


def estimate_active_raters(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct raters per UTC date and over the `window_days` ending on that date.

    Ratings are scanned once to build daily sketches, and only the sketches are exploded per window.
    """
    rolling_counts = (
        events.filter(all_not_null("epoch_s"))
        .groupBy(utc_date(epoch_to_timestamp()).alias("day"))
        .agg(F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("users"))
        .withColumn("day_users", F.theta_sketch_estimate("users"))
        .withColumn(
            "date", F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
        )
        .groupBy("date")
        .agg(
            F.expr("max(if(date = day, day_users, 0)) AS day_users"),
            _estimate_union_size("users").alias("month_users"),
        )
    )
    in_range = F.max("day_users").over(Window.orderBy(F.desc("date"))) > 0
    observed = (
        rolling_counts.withColumn("in_range", in_range)
        .filter("in_range")
        .drop("in_range")
    )
    return fill_missing_days(observed)


def estimate_count_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 20_000
) -> DataFrame:
    """Estimate rating count quantiles per user, movie and day, within `1 / accuracy` rank error."""
    counts = (
        ratings.filter(all_not_null("rating"))
        .select(
            F.col("user_id").alias("user"),
            F.col("movie_id").alias("movie"),
            F.unix_date(utc_date()).alias("day"),
        )
        .unpivot([], None, "entity", "id")
        .dropna()
        .groupBy("entity", "id")
        .count()
    )
    quantiles = F.percentile_approx(
        "count", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        counts.groupBy("entity")
        .agg(F.lit(list(permilles)).alias("permille"), quantiles.alias("rating_count"))
        .select("entity", F.inline(F.arrays_zip("permille", "rating_count")))
    )


def user_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each rater with rating statistics, favourite genre and tag count."""
    movies, tags = (read_table(spark, data_dir, table) for table in ("movies", "tags"))
    return profile_users(silver_ratings(spark, data_dir), movies, tags)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per genre, by year and overall."""
    events, movies = (
        read_table(spark, data_dir, table) for table in ("ratings", "movies")
    )
    return estimate_genre_audience(events, movies)


def approx_rolling_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active raters for every day in the rating history."""
    return estimate_active_raters(read_table(spark, data_dir, "ratings"))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating count per user, movie and day, for choosing thresholds."""
    return estimate_count_quantiles(silver_ratings(spark, data_dir))


def _estimate_union_size(sketch_col: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_LG_NOM_ENTRIES))
