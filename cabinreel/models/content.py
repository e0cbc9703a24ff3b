"""Content-based models that predict a movie's genre and mean rating from tags, title and genres.

Both models are tables of per-feature statistics, so the vocabulary can be any size. A movie's own
contribution is subtracted before it is scored, which gives leave-one-out predictions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.functions.genres import STANDARD_GENRES, distinct_genres, matching_genres
from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.stars import MAX_RATING, MIN_RATING, clip_rating
from cabinreel.functions.text import words
from cabinreel.models.linear import fit_linear
from cabinreel.operators.skew import SkewJoin
from cabinreel.operators.totals import cross_join_scalars, with_totals
from cabinreel.plans.insights.releases import RECENT_YEARS, find_cutoff
from cabinreel.plans.insights.tags import normalise_tags
from cabinreel.plans.layers.gold import summarise_movies
from cabinreel.plans.layers.silver import silver_ratings, with_release_year
from cabinreel.runtime.lineage import materialize
from cabinreel.sources.tables import read_table

_EFFECT_PENALTY = 0.01
_FEATURE_TYPES = ("tag", "title", "genre")


def extract_content_features(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per movie and feature (tag, title word or genre).

    Columns are `movie_id`, `kind` (feature type), `clue` (feature hash) and `uses` (count).
    """
    sources = [
        normalise_tags(tags).select("movie_id", F.lit("tag"), "tag"),
        movies.select("movie_id", F.lit("title"), F.explode(words("title"))),
        movies.select("movie_id", F.lit("genre"), F.explode(distinct_genres())),
    ]
    terms = (
        sources[0].union(sources[1]).union(sources[2]).toDF("movie_id", "kind", "text")
    )
    feature_hash = F.xxhash64("kind", "text").alias("clue")
    return terms.groupBy("movie_id", "kind", feature_hash).agg(
        F.count("*").alias("uses")
    )


def predict_genres(
    movies: DataFrame,
    tags: DataFrame,
    tag_prior: float = 5.0,
    title_prior: float = 25.0,
) -> DataFrame:
    """Assign each tagged movie a standard `predicted_genre` using naive Bayes.

    Each feature multiplies a genre's base rate by the genre's lift among the other labelled movies
    with that feature. The priors are pseudo-counts that smooth towards the base rate.
    """
    genre_ids = range(len(STANDARD_GENRES))
    labels = movies.withColumn("labels", matching_genres(STANDARD_GENRES)).selectExpr(
        "movie_id",
        "int(size(labels) > 0) AS own",
        *(
            f"int(array_contains(labels, '{STANDARD_GENRES[i]}')) AS own_{i}"
            for i in genre_ids
        ),
    )
    features = materialize(
        extract_content_features(movies, tags).filter("kind <> 'genre'")
    )
    feature_join = SkewJoin(features, "clue")
    features = SkewJoin(features, "movie_id").join(features, labels)

    def count_labels(name: str) -> list[str]:
        return [
            f"sum(own) AS {name}",
            *(f"sum(own_{i}) AS {name}_{i}" for i in genre_ids),
        ]

    model = features.groupBy("clue").agg(*map(F.expr, count_labels("with_clue")))
    label_totals = labels.selectExpr(*count_labels("overall"))
    evidence = cross_join_scalars(
        feature_join.look_up(features, model), label_totals
    ).selectExpr(
        "movie_id",
        "kind",
        "own",
        f"if(kind = 'tag', {tag_prior}D, {title_prior}D) AS prior",
        "with_clue - own AS others",
        *(f"with_clue_{i} - own_{i} AS others_{i}" for i in genre_ids),
        *(
            f"(overall_{i} - own_{i} + 1) / (overall - own + 2) AS base_{i}"
            for i in genre_ids
        ),
    )
    scores = ", ".join(
        f"struct(ln(max(base_{i})) + sum(ln((others_{i} / base_{i} + prior) / (others + prior))),"
        f" '{STANDARD_GENRES[i]}' AS genre)"
        for i in genre_ids
    )
    return (
        evidence.groupBy("movie_id")
        .agg(
            F.expr("max(own) = 1 AS is_labelled"),
            F.expr(f"greatest({scores}).genre AS predicted_genre"),
            F.expr("bool_or(kind = 'tag') AS is_tagged"),
        )
        .filter("is_tagged")
        .drop("is_tagged")
    )


def forecast_new_releases(
    summary: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    years_back: int = RECENT_YEARS,
    movie_prior: float = 5.0,
    feature_prior: float = 5.0,
) -> DataFrame:
    """Return a `predicted_rating` for each recent release, training only on earlier releases.

    A feature's effect is the deviation from the global mean of the earlier movies that have it.
    A ridge regression then combines the tag, title and genre effects. A movie with `movie_prior`
    ratings has weight 0.5, and an effect supported by `feature_prior` movies is shrunk by half.
    """
    with_cutoff = cross_join_scalars(
        with_release_year(movies), find_cutoff(summary, "last_rated", years_back)
    )
    is_train = F.expr("release_year < cutoff_year AND rating_count > 0")
    samples = with_cutoff.join(summary, "movie_id", "left").select(
        "movie_id",
        F.expr("coalesce(rating_count, 0) AS rating_count"),
        "avg_rating",
        F.expr("release_year >= cutoff_year AS is_recent"),
        F.when(
            is_train, F.expr(f"rating_count / (rating_count + {movie_prior}D)")
        ).alias("weight"),
        F.when(is_train, clip_rating(F.col("avg_rating"))).alias("level"),
    )
    midpoint = (MIN_RATING + MAX_RATING) / 2
    mean = F.expr(f"coalesce(sum(weight * level) / sum(weight), {midpoint}D)")
    samples = with_totals(materialize(samples), usual=mean).withColumn(
        "gap", F.expr("level - usual")
    )
    effects = _compute_feature_effects(
        extract_content_features(movies, tags), samples, feature_prior
    )
    effect_cols = [f"{kind}_effect" for kind in _FEATURE_TYPES]
    samples = materialize(
        samples.join(effects, "movie_id", "left").fillna(0, effect_cols)
    )
    penalties = dict.fromkeys(effect_cols, _EFFECT_PENALTY)
    predicted_offset = fit_linear(
        samples.filter(all_not_null("weight")), penalties, "gap", "weight"
    )
    return samples.filter("is_recent").select(
        "movie_id",
        "rating_count",
        "avg_rating",
        clip_rating(F.col("usual") + predicted_offset).alias("predicted_rating"),
    )


def _compute_feature_effects(
    features: DataFrame, samples: DataFrame, prior: float
) -> DataFrame:
    """Compute the mean leave-one-out feature effect per movie and feature type."""
    contributions = samples.selectExpr(
        "movie_id", "weight", "weight * gap AS pull"
    ).fillna(0.0)
    features = materialize(features)
    feature_join = SkewJoin(features, "clue")
    features = SkewJoin(features, "movie_id").join(features, contributions)
    model = features.groupBy("clue").agg(
        F.sum("weight").alias("all_weight"), F.sum("pull").alias("all_pull")
    )
    effect = f"(all_pull - pull) / (all_weight - weight + {prior}D)"
    means = (
        F.expr(
            f"sum(if(kind = '{kind}', sqrt(uses) * {effect}, 0))"
            f" / (1 + sum(if(kind = '{kind}', sqrt(uses), 0))) AS {kind}_effect"
        )
        for kind in _FEATURE_TYPES
    )
    return feature_join.look_up(features, model).groupBy("movie_id").agg(*means)


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tagged movie's genre, so unlabelled movies can count towards a quota."""
    return predict_genres(
        *(read_table(spark, data_dir, table) for table in ("movies", "tags"))
    )


def new_release_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating of each recent release without using its own ratings."""
    summary = materialize(summarise_movies(silver_ratings(spark, data_dir)))
    movies, tags = (read_table(spark, data_dir, table) for table in ("movies", "tags"))
    return forecast_new_releases(summary, movies, tags)
