"""Tests for total shuffle volume and rows per task when no input is small enough to broadcast."""

import random

import pytest

from cabinreel.definitions import load_sql_definition
from cabinreel.jobs import find_jobs
from cabinreel.models.recommendations import recommend
from cabinreel.plans.anomalies.accounts import find_rings
from cabinreel.plans.catalog.reports import measure_reach
from cabinreel.plans.insights.audience import profile_users
from cabinreel.plans.layers.silver import latest_ratings, silver_ratings
from cabinreel.runtime.lineage import written_copy
from cabinreel.runtime.sizing import TASK_ROWS_SETTING
from cabinreel.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    final_plan,
    query_duckdb,
    settings,
    write_tables,
)
from tests.usage import measured

NUM_RATINGS = 24_000
SMALL_TASK_SETTINGS = {TASK_ROWS_SETTING: "2000", "spark.sql.shuffle.partitions": "2"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    rng = random.Random(1)
    ratings = [
        (user, movie, rng.choice([3.5, 4.0, 4.5, 5.0]), rng.randrange(10**9))
        for user in range(NUM_RATINGS // 80)
        for movie in [*rng.sample(range(100), 79), 100 + user % 20]
    ]
    genres = ["War", "Drama", "Comedy", "Horror"]
    movies = [
        (n, f"Movie {n} (1999)", "|".join(rng.sample(genres, 2))) for n in range(120)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), ratings=ratings, movies=movies)


def measure_job_usage(spark, job_name, data_dir):
    with settings(spark, SMALL_TASK_SETTINGS), measured(spark) as usage:
        assert find_jobs()[job_name](spark, data_dir).toArrow().num_rows
    return usage


def test_debiasing_avoids_reshuffling_ratings(strained_spark, busy_dir):
    assert (
        measure_job_usage(
            strained_spark, "debiased_movie_ratings", busy_dir
        ).shuffled_rows
        < 3 * NUM_RATINGS
    )


def test_random_walk_avoids_reshuffling_edges(strained_spark, busy_dir):
    assert (
        measure_job_usage(strained_spark, "gem_affinity_walk", busy_dir).shuffled_rows
        < 3 * NUM_RATINGS
    )


def assert_tasks_stay_small(spark, data_dir, job):
    ratings = written_copy(silver_ratings(spark, data_dir))
    movies, tags = (read_table(spark, data_dir, name) for name in ("movies", "tags"))
    with settings(spark, SMALL_TASK_SETTINGS), measured(spark) as usage:
        job(ratings, movies, tags).toArrow()
    assert usage.task_rows < NUM_RATINGS / 4


def test_recommend_avoids_row_explosion_for_skipped_ranks(spark, busy_dir):
    ratings = written_copy(silver_ratings(spark, busy_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), measured(
        spark
    ) as usage:
        recommendations = recommend(
            ratings, read_table(spark, busy_dir, "movies")
        ).toArrow()
    assert (
        recommendations.num_rows == NUM_RATINGS // 8
        and usage.shuffled_rows < 2.5 * NUM_RATINGS
    )


def test_find_rings_limits_rows_per_task(strained_spark, busy_dir):
    assert_tasks_stay_small(
        strained_spark, busy_dir, lambda ratings, *_: find_rings(ratings)
    )


def test_profile_users_limits_rows_per_task(strained_spark, busy_dir):
    assert_tasks_stay_small(strained_spark, busy_dir, profile_users)


def test_measure_reach_limits_rows_per_task(strained_spark, busy_dir):
    catalog = strained_spark.range(5).selectExpr(
        "id AS movie_id", "'gem' AS selection_reason"
    )
    assert_tasks_stay_small(
        strained_spark,
        busy_dir,
        lambda ratings, movies, _: measure_reach(catalog, ratings, movies),
    )


@pytest.mark.parametrize(
    "name",
    [
        "catalog_audience_reach",
        "user_taste_profiles",
        "catalog_backtest",
        "trailing_year_debuts",
    ],
)
def test_rating_deduplication_limits_rows_per_task(strained_spark, busy_dir, name):
    with settings(strained_spark, SMALL_TASK_SETTINGS), measured(
        strained_spark
    ) as usage:
        actual = find_jobs()[name](strained_spark, busy_dir).toArrow()
    assert usage.task_rows < NUM_RATINGS / 4
    assert_tables_equal(actual, query_duckdb(busy_dir, load_sql_definition(name)))


def test_latest_ratings_does_not_sort_in_scan_stage(spark, busy_dir):
    with settings(spark, SMALL_TASK_SETTINGS):
        _, scan_stage = final_plan(latest_ratings(spark, busy_dir)).split("Exchange")
    assert "FileScan" in scan_stage and "Sort" not in scan_stage


def test_latest_ratings_spreads_hot_key_versions_across_tasks(spark, tmp_path):
    unique_rows = [(n // 80, n % 80, 3.0, n) for n in range(NUM_RATINGS // 2)]
    hot_key_rows = [
        (1, 1, [None, 2.0, 4.5][n % 3], n % 100 or None)
        for n in range(NUM_RATINGS // 2)
    ]
    data_dir = write_tables(tmp_path, ratings=unique_rows + hot_key_rows)
    with settings(spark, SMALL_TASK_SETTINGS), measured(spark) as usage:
        actual = latest_ratings(spark, data_dir).toArrow()
    assert usage.task_rows < NUM_RATINGS / 8
    assert_tables_equal(
        actual, query_duckdb(data_dir, load_sql_definition("latest_ratings"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "catalog_audience_reach",
        "catalog_backtest",
        "movie_rating_history",
        "trailing_year_debuts",
    ],
)
def test_edge_case_results_match_sql_definition_with_small_tasks(
    spark, awkward_dir, name
):
    row_count = read_table(spark, awkward_dir, "ratings").count()
    with settings(spark, {TASK_ROWS_SETTING: str(row_count // 4)}):
        actual = find_jobs()[name](spark, awkward_dir).toArrow()
    assert_tables_equal(actual, query_duckdb(awkward_dir, load_sql_definition(name)))
