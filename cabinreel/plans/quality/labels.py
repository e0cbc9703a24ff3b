"""Detect non-standard genre labels, which analyses and quotas miss because they match exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import STANDARD_GENRES, distinct_genres
from cabinreel.sources.tables import read_table


def suggest_label_corrections(movies: DataFrame, chars_per_edit: int = 4) -> DataFrame:
    """Fuzzy-match each non-standard label to the closest `standard_genre` by Levenshtein distance.

    Case and surrounding spaces are ignored, and one edit is allowed per `chars_per_edit` characters
    of the standard label. `gained_movies` counts movies that do not already list that label.
    """
    return (
        movies.select(distinct_genres().alias("labels"))
        .withColumn("genre", F.explode("labels"))
        .filter(~F.col("genre").isin(*STANDARD_GENRES))
        .withColumn("standard_genre", _nearest_standard_genre("genre", chars_per_edit))
        .groupBy("genre", "standard_genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.expr(
                "count_if(NOT array_contains(labels, standard_genre)) AS gained_movies"
            ),
        )
        .orderBy(F.desc("movie_count"), "genre")
    )


def _nearest_standard_genre(label_col: str, chars_per_edit: int) -> Column:
    distances = ", ".join(
        f"struct(levenshtein(lower(trim({label_col})), '{genre.lower()}') AS edits, '{genre}' AS genre)"
        for genre in STANDARD_GENRES
    )
    is_within_threshold = (
        f"option -> option.edits * {chars_per_edit} <= length(option.genre)"
    )
    return F.expr(f"array_min(filter(array({distances}), {is_within_threshold})).genre")


def genre_label_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt genres so that analyses include the affected movies."""
    return suggest_label_corrections(read_table(spark, data_dir, "movies"))
