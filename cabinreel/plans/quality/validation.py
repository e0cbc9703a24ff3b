"""Data quality and referential integrity checks on the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.stars import is_valid_rating
from cabinreel.functions.times import epoch_to_timestamp, utc_year
from cabinreel.operators.totals import cross_join_scalars
from cabinreel.plans.layers.silver import with_release_year
from cabinreel.plans.quality.profile import count_duplicates
from cabinreel.sources.schemas import EXPORT_TABLES
from cabinreel.sources.tables import read_table

# Issue name -> (condition on an id's row counts in the four tables, count column to report).
_ID_ISSUES = {
    "rated_unlisted": ("ratings > 0 AND movies = 0", "ratings"),
    "tagged_unlisted": ("tags > 0 AND movies = 0", "tags"),
    "linked_unlisted": ("links > 0 AND movies = 0", "links"),
    "no_link": ("movies > 0 AND links = 0", "movies"),
    "unused": ("movies > 0 AND ratings = 0 AND tags = 0", "movies"),
}


def count_violations(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and share of rating rows violating each rule. A row can violate several."""
    duplicate_counts = count_duplicates(events.distinct()).selectExpr(
        "raw_rows AS distinct_rows", "removed_rows AS superseded"
    )
    return (
        cross_join_scalars(_count_invalid_values(events, movies), duplicate_counts)
        .withColumn("resent", F.expr("all_rows - distinct_rows"))
        .drop("distinct_rows")
        .unpivot("all_rows", None, "rule_name", "bad_rows")
        .selectExpr(
            "rule_name", "bad_rows", "try_divide(bad_rows, all_rows) AS bad_share"
        )
    )


def _count_invalid_values(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row of row-level rule violation counts, pre-aggregating by movie and year."""
    counts = events.groupBy(
        "movie_id", utc_year(epoch_to_timestamp()).alias("year")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("rating")).alias("null_rating"),
        F.count_if(F.isnull("epoch_s")).alias("null_time"),
        F.count_if(~is_valid_rating(F.col("rating"))).alias("off_scale"),
    )
    catalog = with_release_year(movies).selectExpr(
        "movie_id", "release_year", "true AS is_listed"
    )
    return (
        counts.join(catalog, "movie_id", "left")
        .selectExpr(
            "sum(rows) AS all_rows",
            "sum(null_rating) AS null_rating",
            "sum(null_time) AS null_time",
            "sum(off_scale) AS off_scale",
            "sum(rows) FILTER (WHERE is_listed IS NULL) AS unknown_movie",
            "sum(rows) FILTER (WHERE year < release_year) AS before_release",
        )
        .fillna(0)
    )


def audit_movie_ids(
    movies: DataFrame, events: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Find movie ids unmatched across tables, using one aggregation instead of five anti-joins."""
    tables = {"movies": movies, "ratings": events, "tags": tags, "links": links}
    movie_ids = reduce(
        DataFrame.unionByName,
        (
            df.select("movie_id", F.lit(name).alias("source"))
            for name, df in tables.items()
        ),
    )
    counts = movie_ids.groupBy("movie_id").agg(
        *(F.expr(f"count_if(source = '{name}') AS {name}") for name in tables)
    )
    issues = [
        F.expr(
            f"struct('{issue}' AS issue, if({condition}, {count_col}, NULL) AS row_count)"
        )
        for issue, (condition, count_col) in _ID_ISSUES.items()
    ]
    return counts.select("movie_id", F.inline(F.array(*issues))).filter(
        all_not_null("row_count")
    )


def rating_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, off-scale, orphaned, pre-release, duplicate and superseded ratings."""
    events, movies = (
        read_table(spark, data_dir, table) for table in ("ratings", "movies")
    )
    return count_violations(events, movies)


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned movie ids, movies with no link, and movies with neither ratings nor tags."""
    return audit_movie_ids(
        *(read_table(spark, data_dir, table) for table in EXPORT_TABLES)
    )
