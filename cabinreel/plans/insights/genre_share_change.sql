WITH rated AS (
    SELECT movie_id, year(ts)::INTEGER AS year, count(*) OVER (PARTITION BY year(ts)) AS year_total
    FROM {{silver_ratings}} JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL AND ts IS NOT NULL
),
shares AS (
    SELECT genre, year, count(*) AS rating_count, count(*) / year_total AS rating_share
    FROM rated JOIN {{distinct_movie_genres}} USING (movie_id)
    GROUP BY genre, year, year_total
)
SELECT s.*,
    (row_number() OVER (PARTITION BY s.year ORDER BY s.rating_count DESC, s.genre))::INTEGER
        AS year_rank,
    s.rating_share - earlier.rating_share AS share_change
FROM shares s LEFT JOIN shares earlier ON earlier.genre = s.genre AND earlier.year = s.year - 1
