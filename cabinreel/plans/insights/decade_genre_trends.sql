WITH rated AS (
    SELECT movie_id, release_year // 10 * 10 AS decade, rating
    FROM {{silver_movie_years}} LEFT JOIN {{latest_ratings}} USING (movie_id)
    WHERE release_year IS NOT NULL
)
SELECT decade, genre, count(DISTINCT movie_id) AS movie_count, count(rating) AS rating_count,
    avg(rating) AS avg_rating
FROM rated JOIN {{distinct_movie_genres}} USING (movie_id)
GROUP BY GROUPING SETS ((decade, genre), (genre))
UNION ALL
SELECT decade, NULL, count(DISTINCT movie_id), count(rating), avg(rating)
FROM rated
GROUP BY ROLLUP (decade)
HAVING count(*) > 0
