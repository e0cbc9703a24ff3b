WITH rated AS (SELECT movie_id, rating FROM {{latest_ratings}} WHERE rating IS NOT NULL),
damped AS (
    SELECT movie_id, count(*) AS rating_count,
        (sum(rating) + 10 * (SELECT avg(rating) FROM rated)) / (count(*) + 10) AS damped_rating
    FROM rated
    GROUP BY movie_id
)
SELECT genre,
    (row_number() OVER (
        PARTITION BY genre ORDER BY damped_rating DESC, rating_count DESC, movie_id
    ))::INTEGER AS rank,
    movie_id, title, rating_count, damped_rating
FROM damped JOIN movies USING (movie_id) JOIN {{distinct_movie_genres}} USING (movie_id)
QUALIFY rank <= 10
