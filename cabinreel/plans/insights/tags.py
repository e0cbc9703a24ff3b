"""Normalisation and analysis of free-text tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.text import normalize_text
from cabinreel.operators.as_of import join_as_of
from cabinreel.operators.frequent import frequent_values
from cabinreel.operators.ranking import top_per_group
from cabinreel.sources.schemas import RATING_KEY
from cabinreel.sources.tables import read_table


def normalise_tags(tags: DataFrame) -> DataFrame:
    """Lowercase and trim tags, dropping those that are null or blank."""
    return tags.withColumn("tag", normalize_text("tag")).filter(all_not_null("tag"))


def rank_tags(tags: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each movie's `top_n` tags by distinct user count."""
    user_counts = (
        normalise_tags(tags)
        .groupBy("movie_id", "tag")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )
    ranked = top_per_group(
        user_counts, ["movie_id"], [F.desc("user_count"), "tag"], top_n
    )
    return ranked.select("movie_id", "rank", "tag", "user_count")


def estimate_frequent_tags(tags: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return tags whose relative frequency is at least `min_support`.

    The result may include false positives with a frequency of at least `min_support / 2`.
    """
    return frequent_values(normalise_tags(tags), "tag", min_support).toDF(
        "tag", "use_count", "total_uses"
    )


def join_ratings_as_of(tags: DataFrame, events: DataFrame) -> DataFrame:
    """Add the user's `rating` of the movie as of each tag event, and the time of that rating."""
    joined = join_as_of(tags, events, RATING_KEY, "epoch_s", ["rating"])
    return joined.selectExpr(
        *tags.columns, "match.rating", "match.epoch_s AS rated_epoch_s"
    )


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five tags by distinct user count."""
    return rank_tags(read_table(spark, data_dir, "tags"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that account for at least 0.2% of all tag events, with estimated counts."""
    return estimate_frequent_tags(read_table(spark, data_dir, "tags"))


def rating_at_tag_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tag with the user's rating at that time, as an indicator of sentiment."""
    tags, events = (read_table(spark, data_dir, table) for table in ("tags", "ratings"))
    return join_ratings_as_of(tags, events)
