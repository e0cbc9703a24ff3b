"""Select the in-flight catalog: recent blockbusters, hidden gems, and a genre quota fill.

Each movie is ranked in every candidate group (`queue`) it qualifies for: recent releases, gems,
one group per genre quota, and the backfill. Earlier sections cannot select more movies than the
catalog size, so only that many rows per group matter. A single pass keeps the top N per group,
and the sections are then selected from this shortlist, whose size is bounded by the policy.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import matching_genres
from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.text import release_year
from cabinreel.operators.ranking import top_per_group
from cabinreel.operators.scoring import with_min_max_blend
from cabinreel.operators.totals import cross_join_scalars
from cabinreel.plans.catalog.policy import DEFAULT_POLICY, CatalogPolicy
from cabinreel.plans.insights.gems import list_gems
from cabinreel.plans.insights.releases import find_cutoff
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.tables import read_table

RECENT = "recent_blockbuster"
GEM = "hidden_gem"
QUOTA = "quota"
BACKFILL = "backfill"
FILL_SECTION = "genre_fill"

_SCORED_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "avg_rating",
    "rating_count",
    "composite_score",
)


def score_movies(
    summary: DataFrame, movies: DataFrame, policy: CatalogPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Combine mean rating and rating count into a weighted `composite_score` from 0 to 1.

    Both are min-max scaled over all rated ids, so ids missing from `movies` still affect the range.
    """
    weights = {
        "avg_rating": policy.quality_weight,
        "rating_count": policy.popularity_weight,
    }
    scored = with_min_max_blend(summary, weights, "composite_score")
    return scored.join(movies, "movie_id").select(*_SCORED_COLUMNS)


def select_movies(
    summary: DataFrame,
    movies: DataFrame,
    policy: CatalogPolicy = DEFAULT_POLICY,
    cutoff_year: int | None = None,
    gems: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Return the catalog movies with their selection step (`picked_by`) and `quota_genres`.

    Quotas are filled independently, so one movie can count towards several genres. The backfill
    covers the resulting shortfall, but not unfilled slots in the recent or gem sections.
    """
    candidates = score_movies(summary, movies, policy)
    if cutoff_year is None:
        candidates = cross_join_scalars(
            candidates, find_cutoff(summary, "last_rated", policy.recent_years)
        )
    else:
        candidates = candidates.withColumn("cutoff_year", F.lit(cutoff_year))
    if gems is None:
        shortlist = _build_shortlist(candidates, policy.gem_rule.holds(), policy)
        gem_picks_sql = _queue_head_sql("'|gems'", policy.gem_slots, "recent")
    else:
        gem_candidates = _collect_gem_candidates(summary.sparkSession, gems, policy)
        is_requested = F.array_contains("wished", F.col("movie_id"))
        shortlist = cross_join_scalars(
            _build_shortlist(
                cross_join_scalars(candidates, gem_candidates), is_requested, policy
            ),
            gem_candidates,
        )
        remaining_ids_sql = "filter(wished, id -> id IS NULL OR NOT array_contains(recent.movie_id, id))"
        has_slot_sql = f"array_contains(slice({remaining_ids_sql}, 1, {policy.gem_slots}), entry.movie.movie_id)"
        gem_picks_sql = (
            f"filter(entries, entry -> entry.queue = '|gems' AND {has_slot_sql}).movie"
        )
    quota_picks_sql = _queue_head_sql("q.genre", "q.slots", "recent || gems")
    open_slots_sql = f"{policy.fill_slots} - size(by_quota)"
    # Each step adds an array column of selected movies, which later steps exclude.
    steps = {
        "recent": _queue_head_sql("'|recent'", policy.recent_slots, "array()"),
        "gems": gem_picks_sql,
        "by_genre": f"transform(quotas, q -> struct(q.genre AS genre, {quota_picks_sql} AS movies))",
        "by_quota": "array_distinct(flatten(by_genre.movies))",
        "backfill": _queue_head_sql(
            "'|all'", open_slots_sql, "recent || gems || by_quota"
        ),
    }
    selections = shortlist.withColumn("quotas", _quotas_array(policy))
    for name, picks_sql in steps.items():
        selections = selections.withColumn(name, F.expr(picks_sql))
    stack_args = f"'{RECENT}', recent, '{GEM}', gems, '{QUOTA}', by_quota, '{BACKFILL}', backfill"
    quota_genres_sql = (
        "array_join(filter(by_genre, g -> array_contains(g.movies, movie)).genre, '|')"
    )
    return (
        selections.selectExpr(
            "by_genre", f"stack(4, {stack_args}) AS (picked_by, movies)"
        )
        .withColumn("movie", F.explode("movies"))
        .selectExpr(
            "movie.*",
            "picked_by",
            f"if(picked_by = '{QUOTA}', {quota_genres_sql}, NULL)",
        )
        .toDF(*_SCORED_COLUMNS, "picked_by", "quota_genres")
    )


def build_catalog(
    summary: DataFrame,
    movies: DataFrame,
    policy: CatalogPolicy = DEFAULT_POLICY,
    cutoff_year: int | None = None,
    gems: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Build the catalog with one row per movie and its section as `selection_reason`.

    `cutoff_year` is the first release year that counts as recent; by default it is derived from
    the latest rating. `gems` overrides the gem rule with an ordered list of ids, or a DataFrame of
    `movie_id` and its sort position, `place`. The first entries not already selected as recent get
    the gem slots. An id that is duplicated, unrated or missing from `movies` leaves its slot empty.
    """
    step = F.col("picked_by")
    section = F.when(step.isin(QUOTA, BACKFILL), FILL_SECTION).otherwise(step)
    return (
        select_movies(summary, movies, policy, cutoff_year, gems)
        .select(*_SCORED_COLUMNS, section.alias("selection_reason"))
        .orderBy(F.desc("selection_reason"), F.desc("composite_score"), "movie_id")
    )


def _collect_gem_candidates(
    spark: SparkSession, gems: Sequence[int] | DataFrame, policy: CatalogPolicy
) -> DataFrame:
    """Return one row with an ordered array, `wished`, of the requested ids that could get a slot.

    The array can be bounded because a duplicated id uses at most `gem_slots` slots, and at most
    `recent_slots` ids are skipped as already selected.
    """
    if not isinstance(gems, DataFrame):
        columns = [pa.array(values, pa.int64()) for values in (gems, range(len(gems)))]
        gems = spark.createDataFrame(pa.table(columns, ["movie_id", "place"]))
    return materialize(
        top_per_group(
            gems.select("place", "movie_id"), ["movie_id"], ["place"], policy.gem_slots
        )
        .groupBy("movie_id")
        .agg(
            F.min("place").alias("first"),
            F.expr("collect_list(struct(place, movie_id)) AS own"),
        )
        .orderBy("first", "movie_id")
        .limit(policy.recent_slots + policy.gem_slots)
        .selectExpr("sort_array(flatten(collect_list(own))).movie_id AS wished")
    )


def _build_shortlist(
    candidates: DataFrame, is_gem: Column, policy: CatalogPolicy
) -> DataFrame:
    """Collect the top movies per queue into one row of at most `size * (quotas + 3)` `entries`.

    Genre queues use the genre name. The others start with a pipe, which no genre can contain.
    """
    is_recent_hit = (release_year() >= F.col("cutoff_year")) & (
        F.col("rating_count") >= policy.recent_min_ratings
    )
    sections = F.array(
        F.when(is_recent_hit, "|recent"), F.when(is_gem, "|gems"), F.lit("|all")
    )
    queue = F.explode(F.concat(sections, matching_genres(policy.quotas))).alias("queue")
    queue_candidates = candidates.select(*_SCORED_COLUMNS, queue).filter(
        all_not_null("queue")
    )
    # Rank gems by mean rating only, since they have few ratings by definition.
    sort_keys = [
        F.expr("if(queue = '|gems', avg_rating, composite_score)").desc(),
        F.expr("if(queue = '|gems', 0, rating_count)").desc(),
        "movie_id",
    ]
    top_candidates = top_per_group(
        queue_candidates, ["queue"], sort_keys, policy.size, "place"
    )
    entry_sql = f"struct(place, queue, struct({', '.join(_SCORED_COLUMNS)}) AS movie)"
    return top_candidates.selectExpr(
        f"sort_array(collect_list({entry_sql})) AS entries"
    )


def _queue_head_sql(queue_sql: str, slots: int | str, excluded_sql: str) -> str:
    """Build SQL for the first `slots` movies of a queue that are not in the array `excluded_sql`."""
    candidates_sql = f"filter(entries, entry -> entry.queue = {queue_sql}).movie"
    return f"slice(array_except({candidates_sql}, {excluded_sql}), 1, {slots})"


def _quotas_array(policy: CatalogPolicy) -> Column:
    """Return the quotas as an array column sorted by genre."""
    quotas = [
        {"genre": genre, "slots": slots}
        for genre, slots in sorted(policy.quotas.items())
    ]
    return F.from_json(
        F.lit(json.dumps(quotas)), "array<struct<genre: string, slots: int>>"
    )


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rated movie, weighting mean rating at 60% and rating count at 40%."""
    return score_movies(*_load_summary_and_movies(spark, data_dir))


def inflight_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 100 movies for a flight: 10 recent hits, 10 hidden gems and 80 across genres."""
    return build_catalog(*_load_summary_and_movies(spark, data_dir))


def curated_catalog(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = 2020,
    gems: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Build the catalog for a cutoff year and gem list; by default the most-rated gems go first."""
    summary, movies = _load_summary_and_movies(spark, data_dir)
    if gems is None:
        gems = list_gems(summary, movies).withColumn("place", -F.col("rating_count"))
    return build_catalog(summary, movies, cutoff_year=cutoff_year, gems=gems)


def catalog_fill_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie in the fill section with what selected it: genre quotas or the backfill."""
    picks = _get_picks_for_steps(spark, data_dir, QUOTA, BACKFILL)
    return picks.select("movie_id", "composite_score", "picked_by", "quota_genres")


def catalog_recent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's top-scoring recent releases with at least ten ratings."""
    return _get_picks_for_steps(spark, data_dir, RECENT).select(*_SCORED_COLUMNS)


def catalog_gem_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's hidden gems: the highest rated, excluding its recent hits."""
    return _get_picks_for_steps(spark, data_dir, GEM).select(*_SCORED_COLUMNS)


def catalog_quota_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies selected by genre quotas, with the genres they count towards."""
    return _get_picks_for_steps(spark, data_dir, QUOTA).select(
        *_SCORED_COLUMNS, "quota_genres"
    )


def catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring movies selected for the fill slots that the quotas leave empty."""
    return _get_picks_for_steps(spark, data_dir, BACKFILL).select(*_SCORED_COLUMNS)


def _load_summary_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    return summary, read_table(spark, data_dir, "movies")


def _get_picks_for_steps(spark: SparkSession, data_dir: str, *steps: str) -> DataFrame:
    picks = select_movies(*_load_summary_and_movies(spark, data_dir))
    return picks.filter(F.col("picked_by").isin(*steps))
