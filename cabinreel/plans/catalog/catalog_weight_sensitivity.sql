WITH scaled AS {{scaled_movie_metrics}},
catalogs AS (
    (
        WITH candidates AS (
            SELECT *, quality * 0.2::DOUBLE + popularity * 0.8::DOUBLE AS composite_score
            FROM scaled
        )
        SELECT *, 0.2::DOUBLE AS quality_weight FROM {{picks_from_candidates}}
    )
    UNION ALL
    (
        WITH candidates AS (
            SELECT *, quality * 0.4::DOUBLE + popularity * 0.6::DOUBLE AS composite_score
            FROM scaled
        )
        SELECT *, 0.4::DOUBLE AS quality_weight FROM {{picks_from_candidates}}
    )
    UNION ALL
    (
        WITH candidates AS (
            SELECT *, quality * 0.6::DOUBLE + popularity * 0.4::DOUBLE AS composite_score
            FROM scaled
        )
        SELECT *, 0.6::DOUBLE AS quality_weight FROM {{picks_from_candidates}}
    )
    UNION ALL
    (
        WITH candidates AS (
            SELECT *, quality * 0.8::DOUBLE + popularity * 0.2::DOUBLE AS composite_score
            FROM scaled
        )
        SELECT *, 0.8::DOUBLE AS quality_weight FROM {{picks_from_candidates}}
    )
)
SELECT quality_weight, quality_weight = 0.6 AS is_policy, count(*) AS movie_count,
    count(*) FILTER (movie_id IN (SELECT movie_id FROM catalogs WHERE quality_weight = 0.6))
        AS kept_movies,
    avg(avg_rating) AS mean_avg_rating, median(rating_count) AS median_rating_count
FROM catalogs
GROUP BY quality_weight
