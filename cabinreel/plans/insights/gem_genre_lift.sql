WITH bridge AS {{silver_movie_genres}},
of_gems AS (
    SELECT genre, count(*) AS hidden_count
    FROM {{hidden_gems}} JOIN bridge USING (movie_id)
    GROUP BY genre
),
of_ratings AS (
    SELECT genre, count(*) AS overall_count
    FROM {{latest_ratings}} JOIN bridge USING (movie_id)
    GROUP BY genre
)
SELECT genre, hidden_count, overall_count,
    hidden_count / sum(hidden_count) OVER () AS hidden_ratio,
    overall_count / sum(overall_count) OVER () AS overall_ratio,
    hidden_ratio / overall_ratio AS over_representation
FROM of_gems JOIN of_ratings USING (genre)
