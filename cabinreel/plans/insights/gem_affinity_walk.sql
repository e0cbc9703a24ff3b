WITH RECURSIVE gems AS (
    SELECT movie_id, 1 / count(*) OVER () AS opening FROM {{movie_metrics}}
    WHERE rating_count BETWEEN 5 AND 49 AND avg_rating > 4
),
likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans,
        count(*) OVER (PARTITION BY user_id) AS liked
    FROM {{latest_ratings}}
    WHERE rating >= 4
),
walk (step, movie_id, score) AS (
    SELECT 0, movie_id, opening FROM gems
    UNION ALL
    SELECT step + 1, movie_id, 0.85 * sum(received / liked) + 0.15 * coalesce(max(opening), 0)
    FROM (
        SELECT step, user_id, sum(score / fans) AS received
        FROM walk JOIN likes USING (movie_id)
        WHERE step < 10
        GROUP BY step, user_id
    )
    JOIN likes USING (user_id)
    LEFT JOIN gems USING (movie_id)
    GROUP BY step, movie_id
)
SELECT movie_id, score, opening IS NOT NULL AS is_gem
FROM walk LEFT JOIN gems USING (movie_id)
WHERE step = 10
