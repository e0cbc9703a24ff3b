"""End-to-end job tests on small edge-case datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from cabinreel.jobs import find_jobs
from tests.awkward import DAY, NEW_YEAR_2024
from tests.support import assert_rows, write_tables

JOBS = find_jobs()
NOW = NEW_YEAR_2024
YEAR_AGO = NOW - 365 * DAY


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / job, **tables)
    )


def rated(movie_id, values, epoch_s=NOW, first_user=0):
    """Build rating rows for one movie, with consecutive user IDs starting at `first_user`."""
    return [
        (user_id, movie_id, value, epoch_s)
        for user_id, value in enumerate(values, first_user)
    ]


def epoch_to_datetime(epoch_s):
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_s)


def test_audience_reach_counts_users_with_no_liked_movie_in_catalog(run):
    actual = run(
        "catalog_audience_reach",
        movies=[(1, "A", "Drama|Comedy"), (2, "B", "Drama"), (3, "C", None)],
        ratings=[
            *rated(1, [4.0, 4.0, 3.5]),
            (1, 2, 5.0, 0),
            (7, 3, 4.0, 0),
            (8, 99, 5.0, 0),
        ],
    )
    genre_rows = [("Comedy", 1, 1, 1.0, 1.0), ("Drama", 1, 1, 1.0, 2.0)]
    assert_rows(actual, [*genre_rows, (None, 2, 1, 0.5, 0.5)])


def test_backtest_training_set_includes_rating_exactly_one_year_old(run):
    train = [(1, 1, 4.0, YEAR_AGO), (2, 1, 1.0, None), (1, 3, 3.0, 0)]
    holdout = [(1, 1, 1.0, YEAR_AGO + 1), (1, 1, 2.0, NOW), (1, 2, 5.0, YEAR_AGO + 1)]
    movies = [(n, "A", "A") for n in (1, 2, 3)]
    actual = run("catalog_backtest", movies=movies, ratings=train + holdout)
    assert_rows(
        actual, [(1, "genre_fill", 4.0, 1, 1, 2.0), (3, "genre_fill", 3.0, 1, 0, None)]
    )


def test_refresh_diff_reports_added_removed_moved_and_kept_movies(run):
    actual = run(
        "catalog_refresh_diff",
        movies=[(n, "Old", None) for n in range(1, 81)],
        ratings=[*rated(1, [5.0] * 4), *((0, n, 4 - n / 100, 0) for n in range(2, 81))],
        movie_updates=[
            (80, "Renamed", None, 1),
            (81, "New", None, 1),
            (82, None, None, 2),
        ],
        rating_updates=[(9, movie_id, 5.0, 0, 1) for movie_id in (1, 81, 82)],
    )
    changes = [
        (1, "Old", "genre_fill", "hidden_gem", "moved"),
        (80, "Renamed", "genre_fill", None, "removed"),
        (81, "New", None, "genre_fill", "added"),
        (82, None, None, "genre_fill", "added"),
    ]
    assert_rows(
        actual,
        changes + [(n, "Old", *["genre_fill"] * 2, "kept") for n in range(2, 80)],
    )


def test_popular_low_rated_movie_is_selected_only_with_high_popularity_weight(run):
    actual = run(
        "catalog_weight_sensitivity",
        movies=[(n, None, None) for n in range(81)],
        ratings=[*((0, n, 5.0, 0) for n in range(80)), *rated(80, [1.0] * 3)],
    )
    included = (80, 79, 4.95, 1.0)
    excluded = (80, 80, 5.0, 1.0)
    expected = [
        (0.2, False, *included),
        (0.4, False, *included),
        (0.8, False, *excluded),
    ]
    assert_rows(actual, [*expected, (0.6, True, *excluded)])


def test_duplicates_are_grouped_by_title_or_external_id_from_same_source(run):
    titles = {
        1: " Heat (1995)",
        2: "HEAT (1995) ",
        3: "Other",
        4: "Heat (1986)",
        5: " ",
        6: "",
    }
    actual = run(
        "duplicate_movie_groups",
        movies=[(movie_id, title, None) for movie_id, title in titles.items()],
        links=[
            (2, 20, 7),
            (3, 30, 7),
            (4, 7, None),
            (5, 50, None),
            (6, 60, 8),
            (99, 50, 8),
        ],
    )
    assert_rows(actual, [(1, 1, 3), (2, 1, 3), (3, 1, 3)])


def test_pooled_metrics_use_latest_rating_per_user_across_duplicate_movies(run):
    actual = run(
        "pooled_duplicate_metrics",
        movies=[(1, "Same", None), (2, "same", None)],
        ratings=[*rated(1, [5.0] * 30), *rated(2, [4.5] * 30, NOW + 1, first_user=20)],
    )
    assert_rows(actual, [(1, 2, 2, 50, 4.7, False)])


def test_label_repairs_allow_one_edit_per_four_characters(run):
    labels = ["drama|Drama", "drama", "Children's", " War", "Wax", "IMAX|IMAX"]
    actual = run(
        "genre_label_repairs",
        movies=[(n, None, label) for n, label in enumerate(labels)],
    )
    repaired = [
        ("drama", "Drama", 2, 1),
        ("Children's", "Children", 1, 1),
        (" War", "War", 1, 1),
    ]
    assert_rows(actual, [*repaired, ("Wax", None, 1, 0), ("IMAX", None, 1, 0)])


def test_validation_counts_all_violations_per_row_and_separates_duplicates_from_updates(
    run,
):
    ratings = [
        *[(1, 1, None, None)] * 3,
        (1, 1, 0.5, NOW),
        (2, 1, 3.25, NOW - 1),
        (1, 9, 5.5, 0),
    ]
    violations = {"null_rating": 3, "null_time": 3, "off_scale": 2, "unknown_movie": 1}
    violations |= {"before_release": 1, "resent": 2, "superseded": 1}
    actual = run("rating_validation", movies=[(1, "A (2024)", None)], ratings=ratings)
    assert_rows(
        actual, [(rule, count, count / 6) for rule, count in violations.items()]
    )
    assert_rows(run("duplicate_audit", ratings=ratings), [(6, 3, 3)])


def test_referential_audit_counts_null_and_duplicate_rows(run):
    actual = run(
        "referential_audit",
        movies=[(1, None, None), (2, None, None)],
        ratings=[(1, 9, None, None)] * 2,
        tags=[(1, 1, None, None), (1, 9, "x", 0)],
        links=[(1, 1, None), (8, 1, None)],
    )
    orphans = [
        (9, "rated_unlisted", 2),
        (9, "tagged_unlisted", 1),
        (8, "linked_unlisted", 1),
    ]
    assert_rows(actual, [*orphans, (2, "no_link", 1), (2, "unused", 1)])


def test_baseline_rating_distribution_includes_unscored_movies(run):
    ratings = [
        *rated(1, [1.0] * 10),
        *rated(2, [5.0] * 21),
        *rated(3, [3.25] * 9 + [None]),
    ]
    expected = [(1, 10, 30 / 40, sqrt(0.5), False), (2, 21, 19 / 40, -sqrt(0.5), False)]
    assert_rows(run("rating_shape_anomalies", ratings=ratings), expected)


def test_raid_detection_requires_ten_same_day_and_ten_prior_ratings(run):
    ratings = [
        row
        for movie_id, before, after in [(1, 10, 10), (2, 9, 10), (3, 10, 9)]
        for row in rated(movie_id, [4.5] * before, NOW - 1)
        + rated(movie_id, [2.5] * after, NOW, 10)
    ]
    ratings += rated(1, [2.5] * 10, NOW + DAY, 20)
    assert_rows(
        run("rating_raid_days", ratings=ratings),
        [(1, date(2024, 1, 1), 10, 2.5, 10, 4.5)],
    )


def test_rolling_baseline_starts_on_day_29_and_includes_days_without_ratings(run):
    ratings = [
        row for day in range(0, 28, 2) for row in rated(day, [3.0] * 2, day * DAY)
    ]
    actual = run(
        "rolling_daily_anomalies", ratings=ratings + rated(28, [3.0] * 5, 28 * DAY)
    )
    unscored = [
        (date(1970, 1, day), 2 * (day % 2), None, None, None) for day in range(1, 29)
    ]
    assert_rows(
        actual, [*unscored, (date(1970, 1, 29), 5, 1.0, 4 / sqrt(28 / 27), True)]
    )


def test_flagged_user_can_change_hidden_gem_status_in_both_directions(run):
    bot_ratings = [
        (99, movie_id, 0.5 if movie_id == 2 else 5.0, 0) for movie_id in range(1, 41)
    ]
    human_ratings = [
        *rated(1, [5.0] * 4),
        *rated(2, [4.5] * 5, 0, 4),
        *rated(50, [3.0] * 11, 0, 9),
    ]
    bot_only = [(movie_id, 1, 5.0, 0, None, False, False) for movie_id in range(3, 41)]
    mixed = [(1, 5, 5.0, 4, 5.0, True, False), (2, 6, 23 / 6, 5, 4.5, False, True)]
    assert_rows(
        run("flagged_user_impact", ratings=bot_ratings + human_ratings),
        mixed + bot_only,
    )


def test_favourite_genre_tie_is_broken_by_lowest_code_point(run):
    user_1_ratings = [(1, 1, 4.0, 5), (1, 2, 3.0, 9), (1, 9, 2.0, None)]
    actual = run(
        "user_taste_profiles",
        movies=[(1, None, "action|War|action"), (2, None, "action")],
        ratings=user_1_ratings + rated(2, [3.5, None], None, 2),
        tags=[(1, 1, "x", 0), (1, 1, "x", 0), (1, 1, None, 0)],
    )
    user_2_profile = (2, 1, 3.5, None, None, None, None, 0)
    assert_rows(
        actual,
        [
            (1, 3, 3.0, 1.0, epoch_to_datetime(5), epoch_to_datetime(9), "War", 2),
            user_2_profile,
        ],
    )


def test_median_of_even_count_is_mean_of_two_middle_values(run):
    actual = run(
        "movie_profiles",
        movies=[(1, "A (1999) ", None), (2, None, None), (3, "C", None)],
        ratings=[
            *rated(1, [1.0, 2.0, 4.0, 4.0], 7),
            (9, 1, None, 8),
            *rated(3, [1, 1, 4], None),
        ],
        links=[(1, 11, None)],
        tags=[(1, 2, "x", 0)],
    )
    expected = [
        (
            1,
            "A (1999) ",
            1999,
            11,
            None,
            4,
            2.75,
            3.0,
            epoch_to_datetime(7),
            epoch_to_datetime(7),
            0,
        ),
        (2, None, None, None, None, 0, None, None, None, None, 1),
        (3, "C", None, None, None, 3, 2.0, 1.0, None, None, 0),
    ]
    assert_rows(actual, expected)


def test_genre_share_change_compares_only_consecutive_calendar_years(run):
    actual = run(
        "genre_share_change",
        movies=[(1, None, "B|A"), (2, None, None), (3, None, "A")],
        ratings=[
            (1, 3, 3.0, 0),
            (1, 1, 3.0, NOW - 1),
            (2, 1, 3.0, NOW),
            *rated(2, [3.0] * 3),
        ],
    )
    yearly_shares = [(2023, 1.0, None), (2024, 0.25, -0.75)]
    expected = [
        (genre, year, 1, share, rank, change)
        for rank, genre in enumerate("AB", start=1)
        for year, share, change in yearly_shares
    ]
    assert_rows(actual, [("A", 1970, 1, 1.0, 1, None), *expected])


def test_decade_totals_count_each_movie_once(run):
    actual = run(
        "decade_genre_trends",
        movies=[
            (1, "A (1999)", "X|Y"),
            (2, "B (1990)", None),
            (3, "C (2000)", "X"),
            (4, "D", "X"),
        ],
        ratings=[*rated(1, [5.0, 4.0]), *rated(2, [3.0]), *rated(4, [1.0])],
    )
    detail_rows = [
        (1990, "X", 1, 2, 4.5),
        (1990, "Y", 1, 2, 4.5),
        (2000, "X", 1, 0, None),
    ]
    totals = [
        (1990, None, 2, 3, 4.0),
        (2000, None, 1, 0, None),
        (None, None, 3, 3, 4.0),
    ]
    assert_rows(
        actual, [*detail_rows, *totals, (None, "X", 2, 2, 4.5), (None, "Y", 1, 2, 4.5)]
    )


def test_damping_ranks_many_good_ratings_above_single_perfect_rating(run):
    actual = run(
        "damped_genre_charts",
        movies=[(1, "One", "A"), (2, "Many", "A|A"), (3, "Unrated", "A")],
        ratings=[*rated(1, [5.0]), *rated(2, [4.0] * 10), *rated(9, [1.0] * 6)],
    )
    assert_rows(actual, [("A", 1, 2, "Many", 10, 3.5), ("A", 2, 1, "One", 1, 35 / 11)])


def test_debuts_exclude_movie_first_rated_exactly_one_year_ago_even_if_superseded(run):
    ratings = [(1, 1, None, YEAR_AGO), (1, 1, 4.0, NOW)]
    ratings += [(1, 2, None, YEAR_AGO + 1), (2, 2, 3.0, None)]
    movies = [(1, "A (2024)", None), (2, "B (1950)", None)]
    actual = run("trailing_year_debuts", movies=movies, ratings=ratings)
    assert_rows(actual, [(2, "B (1950)", epoch_to_datetime(YEAR_AGO + 1), 1, 3.0)])


def test_release_age_uses_calendar_years_and_can_be_negative(run):
    actual = run(
        "rating_by_release_age",
        movies=[(1, "A (2024)", None), (2, "B (2023)", None), (3, "C", None)],
        ratings=[
            *rated(1, [5.0, 5.0]),
            (9, 1, 1.0, NOW - 1),
            (9, 2, 2.0, NOW - 1),
            (9, 3, 1.0, 0),
        ],
    )
    assert_rows(actual, [(-1, 1, 1, 1.0), (0, 3, 2, 4.0)])


def test_recent_release_cutoff_considers_null_rating_of_unknown_movie(run):
    actual = run(
        "recent_releases",
        movies=[(year, f"A ({year})", None) for year in (2022, 2023, 2024, 2030)],
        ratings=[
            (1, 9, None, NOW),
            (1, 2022, 5.0, 0),
            (1, 2023, 2.0, 0),
            (1, 2030, None, 0),
        ],
    )
    expected = [(2023, "A (2023)", 2023, 2.0, 1), (2030, "A (2030)", 2030, None, 0)]
    assert_rows(actual, [(*row, 2024, 2023) for row in expected])


def test_top_tags_count_distinct_users_and_are_limited_to_five(run):
    user_tags = [(1, " Fun"), (2, "FUN "), *[(1, "zzz")] * 3, (1, " "), (1, None)]
    user_tags += [(1, tag) for tag in "abcd"]
    actual = run(
        "movie_top_tags", tags=[(user_id, 7, tag, 0) for user_id, tag in user_tags]
    )
    assert_rows(
        actual, [(7, 1, "fun", 2), *((7, n, tag, 1) for n, tag in enumerate("abcd", 2))]
    )


def test_gold_summary_counts_each_movie_once_per_genre(run):
    actual = run(
        "gold_metric_summary",
        movies=[(1, None, "A|A"), (2, None, "A|B")],
        ratings=[*rated(1, [2.0, 3.0, 4.0]), (1, 2, None, 0)],
        tags=[(1, 2, "x", 0)] * 3,
    )
    count_stats = [("rating_count", 3, 2.0, sqrt(12), 0.0, 6.0)]
    count_stats += [("tag_count", 3, 2.0, sqrt(3), 0.0, 3.0)]
    assert_rows(actual, [("avg_rating", 1, 3.0, None, 3.0, 3.0), *count_stats])


@pytest.mark.parametrize(("others", "is_flagged"), [(9, False), (10, True)])
def test_zero_variance_movie_is_flagged_only_with_at_least_eleven_movies(
    run, others, is_flagged
):
    high_variance = [
        row for movie_id in range(others) for row in rated(movie_id, [1.0, 5.0] * 5)
    ]
    ratings = [*high_variance, *rated(77, [3.0] * 10), *rated(78, [3.0] * 9)]
    actual = run(
        "suspicious_movies", movies=[(77, None, None), (78, "B", None)], ratings=ratings
    )
    assert_rows(actual, [(77, None, 10, 3.0, 0.0, -10 / sqrt(11))] * is_flagged)


def test_cohort_retention_skips_inactive_months_and_counts_null_ratings(run):
    ratings = [
        *rated(1, [3.0, None], NOW - 1),
        (0, 1, 3.0, NOW + 31 * DAY),
        (5, 1, 1.0, None),
    ]
    actual = run("rater_cohort_retention", ratings=ratings * 2)
    assert_rows(
        actual, [(date(2023, 12, 1), 0, 2, 2, 1.0), (date(2023, 12, 1), 2, 2, 1, 0.5)]
    )


def test_drift_is_measured_against_all_previous_batches(run):
    second_batch = [
        (1, 1, 5.0, 0, 2),
        (7, 2, 5.0, 0, 2),
        (7, 2, None, 0, 2),
        (1, 3, 2.0, 0, 2),
    ]
    actual = run(
        "delivery_drift_report",
        movies=[(1, None, None)],
        movie_updates=[(3, None, None, 2), (2, None, None, 4)],
        ratings=rated(1, [1.0, 3.0]),
        rating_updates=[*second_batch, (7, 2, None, 0, 5)],
    )
    expected = [
        (2, 4, 0.25, 0.5, 0.5, 4.0, 2.0, 2 / 3),
        (5, 1, 1.0, 0.0, 0.0, None, 3.2, None),
    ]
    assert_rows(actual, expected)
