"""Silver layer: deduplicated ratings, typed timestamps, and parsed genres and release years.

Throughout the library, `events` are raw rating rows with `epoch_s`, and `ratings` are the current
ratings per user and movie returned by `clean_ratings`, with `ts`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import split_genres
from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.text import release_year
from cabinreel.functions.times import epoch_to_timestamp
from cabinreel.operators.latest import keep_latest_at_scale
from cabinreel.operators.totals import cross_join_scalars
from cabinreel.sources.schemas import RATING_KEY, RATING_VERSION_COLUMNS
from cabinreel.sources.tables import read_table
from cabinreel.sources.warehouse import Warehouse


def deduplicate_ratings(events: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie, even a null, which retracts an earlier rating.

    Rows with a null user or movie id are dropped. Filtering explicitly also stops the optimizer
    from inferring the filter from joins for only some consumers, so they all reuse one shuffle.
    `events` should be a stored table or materialized.
    """
    valid_events = events.filter(all_not_null(*RATING_KEY))
    return keep_latest_at_scale(
        valid_events, RATING_KEY, RATING_VERSION_COLUMNS
    ).select(*RATING_KEY, "rating", "epoch_s")


def with_timestamp(df: DataFrame) -> DataFrame:
    """Replace `epoch_s` with the timestamp column `ts`."""
    return df.withColumn("epoch_s", epoch_to_timestamp()).withColumnRenamed(
        "epoch_s", "ts"
    )


def clean_ratings(events: DataFrame) -> DataFrame:
    """Return the current ratings with columns `user_id, movie_id, rating, ts`."""
    return with_timestamp(deduplicate_ratings(events))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode `genres` into one row per label, in a new `genre` column."""
    return movies.withColumn("genre", F.explode(split_genres()))


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add `release_year` parsed from the title, or null if the title has no year."""
    return movies.withColumn("release_year", release_year())


def measure_time_range(ratings: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest rating timestamps."""
    return ratings.selectExpr("min(ts) AS earliest", "max(ts) AS latest")


def measure_year_coverage(movie_years: DataFrame) -> DataFrame:
    """Return one row with the counts of movies with and without a release year."""
    return movie_years.selectExpr(
        "count(release_year) AS parsed_years",
        "count_if(release_year IS NULL) AS unparsed_years",
    )


def write_silver(
    warehouse: Warehouse, events: DataFrame, tags: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Publish the four silver tables."""
    cleansed_tables = {
        "ratings": clean_ratings(events),
        "tags": with_timestamp(tags),
        "movie_genres": explode_genres(movies),
        "movie_years": with_release_year(movies),
    }
    return warehouse.publish_all("silver", cleansed_tables)


def report_cleansing(
    events: DataFrame, silver_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of data quality metrics for the published silver tables."""
    return cross_join_scalars(
        events.selectExpr("count(*) AS raw_rows"),
        silver_tables["ratings"].selectExpr("count(*) AS kept_rows"),
        measure_time_range(silver_tables["ratings"]),
        silver_tables["tags"].selectExpr("count(*) AS tag_rows"),
        silver_tables["movie_years"].selectExpr("count(*) AS movie_rows"),
        silver_tables["movie_genres"].selectExpr("count(*) AS bridge_rows"),
        measure_year_coverage(silver_tables["movie_years"]),
    ).selectExpr(
        "raw_rows",
        "kept_rows",
        "raw_rows - kept_rows AS removed_rows",
        "* EXCEPT (raw_rows, kept_rows)",
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, preserving the input schema."""
    return deduplicate_ratings(read_table(spark, data_dir, "ratings"))


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie with a timestamp, the input to most analyses."""
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def silver_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tag event with a timestamp. Tags are never deduplicated."""
    return with_timestamp(read_table(spark, data_dir, "tags"))


def silver_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-genre bridge table, with one row per listed genre."""
    return explode_genres(read_table(spark, data_dir, "movies"))


def silver_movie_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with the release year parsed from the end of its title."""
    return with_release_year(read_table(spark, data_dir, "movies"))


def silver_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish silver tables and report duplicates, time range, genre fan-out and year coverage."""
    events, tags, movies = (
        read_table(spark, data_dir, t) for t in ("ratings", "tags", "movies")
    )
    silver_tables = write_silver(Warehouse(spark, output_dir), events, tags, movies)
    return report_cleansing(events, silver_tables)
