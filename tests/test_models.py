"""Tests for the models: holdout accuracy, data leakage and edge-case input."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabinreel.definitions import expand_sql_references
from cabinreel.functions.genres import STANDARD_GENRES
from cabinreel.models import bots, content, offsets, volume_forecast
from cabinreel.models.recommendations import recommend, user_recommendations
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import clean_ratings, silver_ratings, with_timestamp
from cabinreel.sources.tables import read_table
from tests.support import (
    assert_rows,
    assert_tables_equal,
    create_df,
    query_duckdb,
    create_ratings_df,
    collect_rows,
)

PREDICTION_SCHEMA = "movie_id bigint, segment int, share double, predicted double"
SPLIT_RATINGS_SQL = """
    SELECT user_id, movie_id, rating,
        count(*) OVER (PARTITION BY user_id) >= 5 AND row_number() OVER (
            PARTITION BY user_id ORDER BY epoch_s DESC NULLS LAST, movie_id DESC
        ) = 1 AS is_held_out
    FROM {{latest_ratings}}
    WHERE rating IS NOT NULL
"""


def table(data_dir, query):
    return query_duckdb(data_dir, expand_sql_references(query)).to_pandas()


def split_ratings(data_dir):
    ratings = table(data_dir, SPLIT_RATINGS_SQL)
    is_held_out = ratings.pop("is_held_out")
    return ratings[~is_held_out], ratings[is_held_out]


def labels_by_movie(data_dir):
    movies = collect_rows(query_duckdb(data_dir, "SELECT movie_id, genres FROM movies"))
    return {movie: set((genres or "").split("|")) for movie, genres in movies}


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_debiased_ratings_match_closed_form_ridge_solution(strained_spark, awkward_dir):
    ratings = table(awkward_dir, SPLIT_RATINGS_SQL)
    (movie_idx, movie_ids), (user_idx, user_ids) = (
        ratings.movie_id.factorize(),
        ratings.user_id.factorize(),
    )
    design_matrix = np.hstack(
        [np.eye(len(movie_ids))[movie_idx], np.eye(len(user_ids))[user_idx]]
    )
    global_mean = ratings.rating.mean()
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    exact_biases = np.linalg.solve(
        normal_matrix, design_matrix.T @ (ratings.rating - global_mean)
    )
    expected = dict(zip(movie_ids, global_mean + exact_biases))
    actual = offsets.debiased_movie_ratings(strained_spark, awkward_dir)
    assert dict(collect_rows(actual, "movie_id", "adjusted_rating")) == pytest.approx(
        expected, rel=5e-4
    )


def test_debiasing_leaves_constant_ratings_unchanged(spark):
    actual = offsets.debias_movies(create_ratings_df(spark, {1: [0, 0], 2: [0, None]}))
    assert_rows(actual, [(1, 2, 0.0, 0.0), (2, 1, 0.0, 0.0)])


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    training, held_out = split_ratings(medium_dir)
    recommended = set(
        collect_rows(user_recommendations(spark, medium_dir), "user_id", "movie_id")
    )
    popular = (
        training[training.rating >= 4].movie_id.value_counts().index[:200].tolist()
    )
    seen = training.groupby("user_id").movie_id.agg(set).to_dict()
    positives = [
        row[:2] for row in held_out[held_out.rating >= 4].itertuples(index=False)
    ]
    baseline_hits = sum(
        movie in [item for item in popular if item not in seen[user]][:10]
        for user, movie in positives
    )
    assert len(recommended.intersection(positives)) > baseline_hits


def test_recommendations_fill_every_list_with_eligible_movies(
    strained_spark, awkward_dir
):
    training, _ = split_ratings(awkward_dir)
    candidates = set(training.movie_id) & set(labels_by_movie(awkward_dir))
    recs_by_user = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(user_recommendations(strained_spark, awkward_dir))
    ):
        recs_by_user[user].append(entry)
    assert (
        set(recs_by_user) <= set(training.user_id)
        and min(map(len, recs_by_user.values())) < 10
    )
    for user, seen in training.groupby("user_id").movie_id:
        eligible = candidates - set(seen)
        ranks, movies, scores = zip(*recs_by_user[user])
        assert ranks == tuple(range(1, min(10, len(eligible)) + 1))
        assert len(eligible & set(movies)) == len(movies)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_low_ratings_affect_recommendations_with_many_heavy_users(spark):
    movies = create_df(
        spark, "movies", [(n, None, ("War", "Musical")[n % 2]) for n in range(2400)]
    )
    heavy_users = spark.range(120_000).selectExpr(
        "id % 100 AS user_id", "id div 100 * 2 + id % 2 AS movie_id", "5D AS rating"
    )
    new_users = create_df(
        spark, "u bigint, m bigint, r double", [(-1, 0, 5.0), (-2, 0, 0.5)]
    )
    actual = sorted(
        collect_rows(
            recommend(heavy_users.union(new_users), movies), "user_id", "movie_id"
        )
    )
    assert len(actual) == 1020
    assert [movie for _, movie in actual[:20]] == [*range(1, 21, 2), *range(2, 22, 2)]


def test_genre_prediction_beats_majority_class_baseline(spark, medium_dir):
    labels = labels_by_movie(medium_dir)
    predictions = [
        row
        for row in collect_rows(content.genre_prediction(spark, medium_dir))
        if row[1]
    ]
    correct = sum(genre in labels[movie] for movie, _, genre in predictions)
    baseline_correct = max(
        sum(g in labels[movie] for movie, _, _ in predictions) for g in STANDARD_GENRES
    )
    assert (correct - baseline_correct) / len(predictions) >= 0.4


def test_genre_prediction_has_no_label_leakage(strained_spark):
    genres = {1: "War", 2: "Drama", 3: "Drama", 4: "war", 5: "Drama", 6: None}
    movie_tags = [
        (1, "tanks"),
        (1, "mud"),
        (4, " TANKS"),
        (4, "mud"),
        (5, "  "),
        (5, None),
        (9, "x"),
    ]
    actual = content.predict_genres(
        create_df(
            strained_spark,
            "movies",
            [(n, None, labels) for n, labels in genres.items()],
        ),
        create_df(
            strained_spark, "tags", [(0, movie, tag, 0) for movie, tag in movie_tags]
        ),
    )
    assert_rows(actual, [(1, True, "Drama"), (4, False, "War")])


def test_release_forecast_beats_mean_baseline_without_target_leakage(spark, medium_dir):
    movies, tags = (read_table(spark, medium_dir, name) for name in ("movies", "tags"))
    summary = summarise_movies(silver_ratings(spark, medium_dir))
    forecast = content.forecast_new_releases(summary, movies, tags)
    query = """
        SELECT avg(avg_rating) AS mean
        FROM {{movie_metrics}} JOIN {{silver_movie_years}} USING (movie_id)
        WHERE rating_count >= 10 AND release_year < (SELECT cutoff_year FROM {{recency_cutoff}})
    """
    forecast_pdf = forecast.toPandas()
    eval_pdf = forecast_pdf[forecast_pdf.rating_count >= 10]
    baseline_rmse = rmse(eval_pdf.avg_rating - table(medium_dir, query)["mean"][0])
    assert rmse(eval_pdf.avg_rating - eval_pdf.predicted_rating) <= 0.9 * baseline_rmse

    is_recent = F.col("movie_id").isin(forecast_pdf.movie_id.tolist())
    perturbed_rating = F.when(is_recent, 0.5).otherwise(F.col("avg_rating"))
    perturbed_summary = summary.withColumn("avg_rating", perturbed_rating)
    perturbed_forecast = content.forecast_new_releases(perturbed_summary, movies, tags)
    assert_tables_equal(
        perturbed_forecast.drop("avg_rating"), forecast.drop("avg_rating")
    )


@pytest.mark.parametrize(("earlier", "expected"), [({}, 2.75), ({3: [4.0]}, 4.0)])
def test_release_forecast_with_little_or_no_training_data(spark, earlier, expected):
    movies = [(1, "A (2023)", None), (2, "B (2030)", "Drama"), (3, "C (1999)", "Drama")]
    actual = content.forecast_new_releases(
        summarise_movies(create_ratings_df(spark, {1: [10.0], **earlier})),
        create_df(spark, "movies", movies),
        create_df(spark, "tags", []),
    )
    assert_rows(actual, [(1, 1, 10.0, expected), (2, 0, None, expected)])


def test_volume_forecast_beats_prior_year_mean_baseline(spark, large_dir):
    query = """
        SELECT rating_count FROM {{rolling_daily_anomalies}} ORDER BY date DESC LIMIT 364 OFFSET 56
    """
    baseline = table(large_dir, query).rating_count.mean()
    forecast_pdf = volume_forecast.daily_volume_forecast(spark, large_dir).toPandas()
    mae = (forecast_pdf.rating_count - forecast_pdf.forecast_count).abs().mean()
    assert (
        len(forecast_pdf) == 56
        and mae < 0.7 * (forecast_pdf.rating_count - baseline).abs().mean()
    )


def test_volume_forecast_ignores_spikes_and_holdout_period(spark):
    def expected_count(day):
        return round(1000 * 1.001**day * (1.5 if day % 7 == 0 else 1))

    start_date = date(2020, 1, 1)
    counts = [
        0 if day >= 700 else expected_count(day) * (40 if day % 97 == 0 else 1)
        for day in range(756)
    ]
    rows = [(start_date + timedelta(day), count) for day, count in enumerate(counts)]
    result = volume_forecast.forecast_last_days(
        create_df(spark, "date date, rating_count bigint", rows)
    )
    forecasts = [forecast for _, _, forecast in sorted(collect_rows(result))]
    assert forecasts == pytest.approx(
        [expected_count(day) for day in range(700, 756)], rel=0.02
    )


@pytest.mark.parametrize("known_days", [1, 57, 60])
def test_volume_forecast_covers_eight_weeks_with_short_history(spark, known_days):
    end_date = date(2024, 1, 1)
    rows = [(end_date - timedelta(day), 3) for day in range(known_days)]
    result = volume_forecast.forecast_last_days(
        create_df(spark, "date date, rating_count bigint", rows)
    )
    forecast = 3.0 if known_days > 56 else 0.0
    assert_rows(
        result,
        [(end_date - timedelta(n), 3 * (n < known_days), forecast) for n in range(56)],
    )


def test_synthetic_bots_score_highest(spark):
    rng = random.Random(3)
    rows = [
        (
            user,
            movie,
            round(2 * rng.gauss(2.5 + movie % 3 / 2, 0.6)) / 2,
            user * 9000 + 45 * step,
        )
        for user in range(400)
        for step, movie in enumerate(rng.sample(range(300), rng.randrange(1, 40)))
    ]
    rows += [(-1, movie, 2.5 + movie % 4 / 2, movie // 3) for movie in range(300)]
    rows += [(-2, movie, 0.5 + movie % 2 * 4.5, movie * 600) for movie in range(40)]
    rows += [(-3, 1, None, None)]
    spam = [(user, movie, "spam", 0) for user in (7, -4) for movie in range(300)]
    tags = with_timestamp(create_df(spark, "tags", [*spam, (-5, 1, None, None)]))
    features = bots.compute_behaviour_features(
        clean_ratings(create_df(spark, "ratings", rows)), tags
    )
    scores = bots.score_accounts(features).toPandas().set_index("user_id")
    assert len(scores) == 405 and scores.bot_score.between(0, 1).all()
    assert set(scores.index[scores.is_suspect]) == {-1, -2, -4, 7}
    assert scores.strongest_signal[-1] == scores.strongest_signal[7] == "pace"


def test_bot_score_increases_for_low_but_not_high_rating_stddev(spark):
    features = spark.range(500).selectExpr(
        "id AS user_id",
        "90L AS rating_count",
        "CASE id WHEN 0 THEN 0D WHEN 1 THEN 2D ELSE 1D END AS rating_stddev",
        "0.5D AS mean_disagreement",
        "1L AS peak_per_minute",
    )
    scores = dict(collect_rows(bots.score_accounts(features), "user_id", "bot_score"))
    assert scores[0] > 0.5 and scores[1] <= scores[2] < 0.1


ALL_ROUNDERS = [(5, 1, 1), (1, 5, 1), (1, 1, 5), (4.2, 4.2, 4.2), (4.99, 4.99, 0.5)]
