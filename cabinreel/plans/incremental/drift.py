"""Measure data drift between each batch of ratings and all previously received data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.operators.totals import cross_join_scalars
from cabinreel.plans.incremental.deliveries import INITIAL_BATCH_NO
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.tables import read_table


def measure_drift(
    events: DataFrame,
    rating_updates: DataFrame,
    movies: DataFrame,
    movie_updates: DataFrame,
) -> DataFrame:
    """Return one row per batch, comparing all its rows with the initial load and earlier batches.

    Reports the shares of rows with a null rating, a new user, or a movie unknown as of that batch;
    the batch and prior mean ratings; and `rating_distance`, the Kolmogorov-Smirnov distance between
    the two rating distributions. Rows are pre-aggregated by rating, user or movie before comparison.
    """
    all_events = _union_initial_load(events, rating_updates)
    rating_counts = materialize(all_events.groupBy("batch_no", "rating").count())
    totals = materialize(_compute_batch_totals(rating_counts))
    return (
        totals.join(_count_new_user_rows(all_events), "batch_no", "left")
        .join(
            _count_unknown_movie_rows(rating_updates, movies, movie_updates),
            "batch_no",
            "left",
        )
        .join(_compute_ks_distances(rating_counts, totals), "batch_no", "left")
        .selectExpr(
            "batch_no",
            "row_count",
            "(row_count - rated) / row_count AS null_rating_share",
            "coalesce(by_new_users, 0) / row_count AS new_user_share",
            "coalesce(of_unknown_movies, 0) / row_count AS unknown_movie_share",
            "try_divide(stars, rated) AS avg_rating",
            "try_divide(prior_stars, prior_rated) AS prior_avg_rating",
            "rating_distance",
        )
    )


def _union_initial_load(initial_load: DataFrame, updates: DataFrame) -> DataFrame:
    return initial_load.withColumn("batch_no", F.lit(INITIAL_BATCH_NO)).unionByName(
        updates
    )


def _compute_batch_totals(rating_counts: DataFrame) -> DataFrame:
    """Compute per-batch and prior counts and sums. The window runs over just one row per batch."""
    prior_window = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rating_counts.groupBy("batch_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(rating IS NULL, 0, count)) AS rated"),
            F.expr("sum(rating * count) AS stars"),
        )
        .withColumns(
            {
                f"prior_{name}": F.sum(name).over(prior_window)
                for name in ("rated", "stars")
            }
        )
        .filter(F.col("batch_no") > INITIAL_BATCH_NO)
    )


def _count_new_user_rows(all_events: DataFrame) -> DataFrame:
    return (
        all_events.groupBy("user_id", "batch_no")
        .count()
        .groupBy("user_id")
        .agg(
            F.min("batch_no").alias("batch_no"),
            F.min_by("count", "batch_no").alias("count"),
        )
        .groupBy("batch_no")
        .agg(F.sum("count").alias("by_new_users"))
    )


def _count_unknown_movie_rows(
    rating_updates: DataFrame, movies: DataFrame, movie_updates: DataFrame
) -> DataFrame:
    all_movies = _union_initial_load(movies, movie_updates)
    first_seen = all_movies.groupBy("movie_id").agg(
        F.min("batch_no").alias("listed_in")
    )
    return (
        rating_updates.groupBy("movie_id", "batch_no")
        .count()
        .join(first_seen, "movie_id", "left")
        .filter("listed_in IS NULL OR listed_in > batch_no")
        .groupBy("batch_no")
        .agg(F.sum("count").alias("of_unknown_movies"))
    )


def _compute_ks_distances(rating_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the maximum absolute difference between the batch and prior empirical CDFs.

    Ratings may have any number of distinct values, so the cumulative difference is computed within
    range partitions, then offset by the total of the preceding partitions.
    """
    range_partitioned = materialize(
        rating_counts.filter(all_not_null("rating"))
        .groupBy("rating")
        .agg(F.expr("map_from_entries(collect_list(struct(batch_no, count))) AS uses"))
        .repartitionByRange("rating")
        .withColumn("part", F.spark_partition_id())
    )
    comparable_batches = totals.filter("rated > 0 AND prior_rated > 0").selectExpr(
        "collect_list(struct(batch_no, rated, prior_rated)) AS deliveries"
    )
    prior_count_sql = "aggregate(map_entries(uses), 0L, (n, e) -> n + if(e.key < batch_no, e.value, 0))"
    share_diff_sql = (
        f"coalesce(uses[batch_no], 0) / rated - {prior_count_sql} / prior_rated"
    )
    return (
        cross_join_scalars(range_partitioned, comparable_batches)
        .select("part", "rating", "uses", F.inline("deliveries"))
        .selectExpr("batch_no", "part", "rating", f"{share_diff_sql} AS step")
        .withColumn(
            "gap",
            F.expr("sum(step) OVER (PARTITION BY batch_no, part ORDER BY rating)"),
        )
        .groupBy("batch_no", "part")
        .agg(
            F.sum("step").alias("rise"),
            F.max("gap").alias("top"),
            F.min("gap").alias("bottom"),
        )
        .withColumn(
            "lift",
            F.expr("sum(rise) OVER (PARTITION BY batch_no ORDER BY part) - rise"),
        )
        .groupBy("batch_no")
        .agg(
            F.expr(
                "least(max(greatest(abs(lift + top), abs(lift + bottom))), 1) rating_distance"
            )
        )
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with all prior data to detect a broken feed or a spike in new accounts."""
    tables = ("ratings", "rating_updates", "movies", "movie_updates")
    return measure_drift(*(read_table(spark, data_dir, table) for table in tables))
