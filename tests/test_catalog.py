"""Tests for catalog selection with non-default policies."""

import random

import pytest

from cabinreel.plans.catalog.alternatives import derive_quotas
from cabinreel.plans.catalog.policy import CatalogPolicy
from cabinreel.plans.catalog.selection import (
    inflight_catalog,
    select_movies,
    score_movies,
)
from cabinreel.plans.layers.gold import summarise_movies
from tests.support import assert_rows, create_df, create_ratings_df, collect_rows


def picks(spark, ratings, movies, policy, **kwargs):
    summary_df = summarise_movies(create_ratings_df(spark, ratings))
    selected_df = select_movies(
        summary_df, create_df(spark, "movies", movies), policy, **kwargs
    )
    return selected_df.select("movie_id", "picked_by", "quota_genres")


def test_full_catalog_has_three_disjoint_sections(spark, medium_dir):
    reasons = dict(
        collect_rows(
            inflight_catalog(spark, medium_dir), "movie_id", "selection_reason"
        )
    )
    sections = ["recent_blockbuster"] * 10 + ["hidden_gem"] * 10 + ["genre_fill"] * 80
    assert list(reasons.values()) == sections


def test_score_normalization_includes_ids_missing_from_movies_table(spark):
    summary_df = summarise_movies(
        create_ratings_df(spark, {1: [1], 2: [3] * 11, 3: [5] * 6})
    )
    scored_df = score_movies(
        summary_df, create_df(spark, "movies", [(2, "B", None), (3, "C", None)])
    )
    assert_rows(scored_df.select("movie_id", "composite_score"), [(2, 0.7), (3, 0.8)])


def test_gems_are_ranked_by_mean_and_underfilled_section_is_not_backfilled(spark):
    ratings = {1: [5] * 5, 2: [4.5] * 49, 3: [1] * 5}
    movies = [(movie, "Old (1990)", "A") for movie in ratings]
    policy = CatalogPolicy(recent_slots=5, gem_slots=1, quotas={})
    assert_rows(picks(spark, ratings, movies, policy), [(1, "hidden_gem", None)])


@pytest.mark.parametrize(
    ("gems", "chosen"),
    [
        ([], []),
        ([1] * 30 + [5, 4, 3, 2], [3, 4, 5]),
        ([4, 99, 1, 4, 3], [4]),
        ([None, 6, 3, 2], [3]),
    ],
)
def test_explicit_gems_are_selected_in_order_and_invalid_entries_consume_slots(
    spark, gems, chosen
):
    ratings = {1: [3] * 10, 2: [5] * 10, 3: [1], 4: [2], 5: [3]}
    movies = [(movie, f"A ({2001 - movie})", None) for movie in range(1, 7)]
    policy = CatalogPolicy(recent_slots=2, gem_slots=3, quotas={})
    selected_df = picks(spark, ratings, movies, policy, cutoff_year=2000, gems=gems)
    expected = [(1, "recent_blockbuster"), *((movie, "hidden_gem") for movie in chosen)]
    assert_rows(selected_df.drop("quota_genres"), expected)


def test_movie_can_count_toward_multiple_quotas(spark):
    genres = {1: "B|A", 2: "A|A|B", 3: "(no genres listed)", 4: None, 5: "A"}
    ratings = {movie: [4 - movie / 2] * (6 - movie) for movie in genres}
    movies = [(movie, None, labels) for movie, labels in genres.items()]
    selected_df = picks(spark, ratings, movies, CatalogPolicy(quotas={"A": 2, "B": 2}))
    quota_rows = [(1, "quota", "A|B"), (2, "quota", "A|B")]
    assert_rows(
        selected_df, [*quota_rows, (3, "backfill", None), (4, "backfill", None)]
    )


def test_unscored_movies_are_selected_in_id_order(spark):
    movies = [(movie, None, "A") for movie in (3, 1, 2)]
    selected_df = picks(
        spark, {1: [1], 2: [2], 3: [3]}, movies, CatalogPolicy(quotas={"A": 1, "B": 1})
    )
    assert_rows(selected_df, [(1, "quota", "A"), (2, "backfill", None)])


@pytest.mark.parametrize("seed", range(3))
def test_shortlist_selection_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    policy = CatalogPolicy(
        recent_slots=3, gem_slots=3, quotas={"A": 4, "B's": 2, "C": 0}
    )
    ratings = {
        n: rng.choices([3.5, 4.5, 5], k=rng.choice([2, 5, 10])) for n in range(80)
    }
    genres = {n: rng.choices(["A", "B's", "C", "D"], k=2) for n in ratings}
    years = {n: rng.choice([2021, 2022]) for n in ratings}
    movies = [(n, f"M ({years[n]})", "|".join(genres[n])) for n in ratings]
    summary_df = summarise_movies(create_ratings_df(spark, ratings))
    scored_df = score_movies(summary_df, create_df(spark, "movies", movies))
    scores = dict(collect_rows(scored_df, "movie_id", "composite_score"))
    means = {n: sum(values) / len(values) for n, values in ratings.items()}
    ranked = sorted(ratings, key=lambda n: (-scores[n], -len(ratings[n]), n))

    recent = [n for n in ranked if years[n] == 2022 and len(ratings[n]) == 10][:3]
    gem_candidates = [
        n for n in ratings if len(ratings[n]) >= 5 and means[n] > 4 and n not in recent
    ]
    gems = sorted(gem_candidates, key=lambda n: -means[n])[:3]
    remaining = [n for n in ranked if n not in recent + gems]
    by_genre = {
        g: [n for n in remaining if g in genres[n]][:size]
        for g, size in policy.quotas.items()
    }
    quota_ids = {n for movie_ids in by_genre.values() for n in movie_ids}
    expected = [
        *((n, "recent_blockbuster", None) for n in recent),
        *((n, "hidden_gem", None) for n in gems),
        *(
            (n, "quota", "|".join(g for g in by_genre if n in by_genre[g]))
            for n in quota_ids
        ),
        *[(n, "backfill", None) for n in remaining if n not in quota_ids][
            : 6 - len(quota_ids)
        ],
    ]
    assert_rows(picks(spark, ratings, movies, policy), expected)


def test_rejects_negative_slots():
    with pytest.raises(ValueError, match="negative"):
        CatalogPolicy(quotas={"Drama": -1})


@pytest.mark.parametrize(("rating", "slots"), [(3, [26, 25, 25]), (None, [0, 0, 0])])
def test_remaining_quota_slots_go_to_higher_ranked_genres(spark, rating, slots):
    summary_df = summarise_movies(create_ratings_df(spark, {1: [rating]}))
    quotas_df = derive_quotas(
        summary_df, create_df(spark, "movies", [(1, None, "C|B|A")])
    )
    assert_rows(quotas_df, zip("ABC", ["volume"] * 3, slots))
