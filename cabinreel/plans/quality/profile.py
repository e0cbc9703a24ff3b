"""Lightweight, read-only profiling queries on the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import split_genres
from cabinreel.plans.layers.silver import (
    explode_genres,
    measure_time_range,
    measure_year_coverage,
    silver_movie_years,
    silver_ratings,
)
from cabinreel.sources.schemas import EXPORT_TABLES, RATING_KEY
from cabinreel.sources.tables import read_table


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    counts = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def count_duplicates(events: DataFrame) -> DataFrame:
    """Return one row of raw, kept and removed counts for deduplication by user and movie."""
    return (
        events.groupBy(*RATING_KEY)
        .count()
        .selectExpr("coalesce(sum(count), 0) AS raw_rows", "count(*) AS kept_rows")
        .withColumn("removed_rows", F.expr("raw_rows - kept_rows"))
    )


def measure_fanout(movies: DataFrame) -> DataFrame:
    """Return one row with the movie count and the row count of the resulting genre bridge."""
    counts = movies.select(F.array_size(split_genres()).alias("labels"))
    return counts.selectExpr(
        "count(*) AS movie_rows", "coalesce(sum(labels), 0) AS bridge_rows"
    )


def list_genre_labels(movies: DataFrame) -> DataFrame:
    """Return the distinct `genre` labels, sorted by code point."""
    return explode_genres(movies).select("genre").distinct().orderBy("genre")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the movies, ratings, tags and links tables."""
    return count_rows(
        {table: read_table(spark, data_dir, table) for table in EXPORT_TABLES}
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows that deduplication would remove."""
    return count_duplicates(read_table(spark, data_dir, "ratings"))


def rating_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the current ratings, to help spot timestamps in the wrong unit."""
    return measure_time_range(silver_ratings(spark, data_dir))


def genre_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row fan-out from exploding movies by genre."""
    return measure_fanout(read_table(spark, data_dir, "movies"))


def release_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles with and without a release year."""
    return measure_year_coverage(silver_movie_years(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all genre labels without normalization, to help spot misspellings."""
    return list_genre_labels(read_table(spark, data_dir, "movies"))
