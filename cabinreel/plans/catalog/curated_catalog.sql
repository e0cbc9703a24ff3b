WITH scored AS (
    SELECT *, row_number() OVER (
        ORDER BY composite_score DESC NULLS LAST, rating_count DESC, movie_id
    ) AS place
    FROM {{composite_scores}}
),
recent AS (
    SELECT movie_id FROM scored JOIN {{silver_movie_years}} USING (movie_id)
    WHERE rating_count >= 10 AND release_year >= 2020
    ORDER BY place
    LIMIT 10
),
gems AS (
    SELECT movie_id FROM {{hidden_gems}} ANTI JOIN recent USING (movie_id)
    ORDER BY rating_count DESC, movie_id
    LIMIT 10
)
SELECT * EXCLUDE (picked_by, quota_genres),
    if(picked_by IN ('quota', 'backfill'), 'genre_fill', picked_by) AS selection_reason
FROM {{picks_after_sections}}
