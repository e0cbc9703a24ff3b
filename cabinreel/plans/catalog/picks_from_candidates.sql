-- Reads `candidates`, which the enclosing statement defines like the composite scores.
WITH scored AS (
    SELECT *, row_number() OVER (
        ORDER BY composite_score DESC NULLS LAST, rating_count DESC, movie_id
    ) AS place
    FROM candidates
),
recent AS (
    SELECT movie_id FROM scored SEMI JOIN {{recent_releases}} USING (movie_id)
    WHERE rating_count >= 10
    ORDER BY place
    LIMIT 10
),
gems AS (
    SELECT movie_id FROM {{hidden_gems}} ANTI JOIN recent USING (movie_id)
    ORDER BY avg_rating DESC, movie_id
    LIMIT 10
)
SELECT * FROM {{picks_after_sections}}
