"""Check that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, floor

import pytest

from cabinreel.definitions import expand_sql_references
from cabinreel.operators.frequent import frequent_values
from cabinreel.plans.insights import audience, tags
from tests.support import assert_tables_equal, create_df, query_duckdb, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, query):
    return collect_rows(query_duckdb(data_dir, expand_sql_references(query)))


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_genre_audience(strained_spark, data_dir):
    query = """
        SELECT genre, year(make_timestamp(epoch_s * 1000000)) AS year, count(DISTINCT user_id)
        FROM ratings JOIN {{distinct_movie_genres}} USING (movie_id)
        WHERE rating IS NOT NULL AND epoch_s IS NOT NULL
        GROUP BY GROUPING SETS ((genre, year), (genre))
    """
    exact_counts = {
        (genre, year): users for genre, year, users in query_exact_rows(data_dir, query)
    }
    actual = collect_rows(audience.approx_genre_audience(strained_spark, data_dir))
    assert len(actual) == len(exact_counts)
    assert all(
        is_within_tolerance(users, exact_counts[genre, year])
        for genre, year, users in actual
    )


def test_rolling_raters(strained_spark, data_dir):
    raters_by_day = defaultdict(set)
    for epoch_s, user in query_exact_rows(
        data_dir, "SELECT epoch_s, user_id FROM ratings"
    ):
        if epoch_s is not None:
            raters_by_day[date(1970, 1, 1) + timedelta(epoch_s // 86_400)].add(user)
    actual = sorted(
        collect_rows(audience.approx_rolling_raters(strained_spark, data_dir))
    )
    num_days = (
        (max(raters_by_day) - min(raters_by_day)).days + 1 if raters_by_day else 0
    )
    first_day = min(raters_by_day, default=None)
    assert [row[0] for row in actual] == [
        first_day + timedelta(n) for n in range(num_days)
    ]
    for day, day_users, month_users in actual:
        window_raters = set().union(
            *(raters_by_day.get(day - timedelta(n), ()) for n in range(30))
        )
        assert is_within_tolerance(
            day_users, len(raters_by_day.get(day, ()))
        ) and is_within_tolerance(month_users, len(window_raters))


def test_saturated_sketches_are_accurate_and_ignore_duplicates_and_order(spark):
    events = spark.range(120_000).selectExpr(
        "id % 90000 AS user_id", "id % 3 AS movie_id", "3D AS rating", "id AS epoch_s"
    )
    movies = create_df(spark, "movies", [(movie, None, "A") for movie in range(3)])
    duplicated_events = events.union(events).repartition(5)
    genre_estimates = audience.estimate_genre_audience(events, movies)
    assert all(
        is_within_tolerance(users, 90_000)
        for _, _, users in collect_rows(genre_estimates)
    )
    assert_tables_equal(
        genre_estimates, audience.estimate_genre_audience(duplicated_events, movies)
    )
    daily_estimates = audience.estimate_active_raters(events)
    (_, day1_users, _), (_, day2_users, rolling_users) = sorted(
        collect_rows(daily_estimates)
    )
    assert (
        is_within_tolerance(day1_users, 86_400)
        and is_within_tolerance(day2_users, 33_600)
        and is_within_tolerance(rolling_users, 90_000)
    )
    assert_tables_equal(
        daily_estimates, audience.estimate_active_raters(duplicated_events)
    )


def test_count_quantiles(strained_spark, data_dir):
    actual = collect_rows(audience.approx_count_quantiles(strained_spark, data_dir))
    for entity, key in (
        ("user", "user_id"),
        ("movie", "movie_id"),
        ("day", "ts::DATE"),
    ):
        query = f"""
            SELECT count(*) FROM {{{{silver_ratings}}}}
            WHERE rating IS NOT NULL AND {key} IS NOT NULL GROUP BY {key} ORDER BY 1
        """
        counts = [count for (count,) in query_exact_rows(data_dir, query)]
        quantiles = {
            permille: value for name, permille, value in actual if name == entity
        }
        assert tuple(quantiles) == (audience.PERMILLES if counts else ())
        for permille, value in quantiles.items():
            min_rank = max(floor((permille - 0.5) * len(counts) / 1000), 1)
            assert (
                value
                in counts[min_rank - 1 : ceil((permille + 0.5) * len(counts) / 1000)]
            )


def assert_frequent_tags(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        tag: count
        for tag, count, reported_total in collect_rows(actual)
        if reported_total == total
    }
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for tag, count in estimates.items():
        assert exact_counts[tag] >= 0.001 * total >= abs(count - exact_counts[tag])


def test_frequent_tags(spark, data_dir):
    normalized_tags = (
        (tag or "").lower().strip(" ")
        for (tag,) in query_exact_rows(data_dir, "SELECT tag FROM tags")
    )
    assert_frequent_tags(
        tags.approx_frequent_tags(spark, data_dir),
        Counter(filter(None, normalized_tags)),
    )


@pytest.mark.parametrize("sketches_per_merge", [1, 3, 512])
def test_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, sketches_per_merge
):
    tag_expr = "string(if(id % 4 = 0, -floor(sqrt(id % 40000)), id)) AS tag"
    df = spark.range(0, 200_000, 1, 7).selectExpr(tag_expr)
    actual = frequent_values(df, "tag", 0.002, sketches_per_merge)
    assert_frequent_tags(actual, Counter(tag for (tag,) in collect_rows(df)))
