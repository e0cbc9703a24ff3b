WITH bridge AS {{silver_movie_genres}},
rated AS (
    SELECT movie_id, genre, avg(rating) AS avg_rating, count(rating) AS rating_count
    FROM {{latest_ratings}} JOIN bridge USING (movie_id)
    GROUP BY movie_id, genre
),
tagged AS (
    SELECT movie_id, genre, count(tag) AS tag_count
    FROM tags JOIN bridge USING (movie_id)
    GROUP BY movie_id, genre
)
SELECT movie_id, genre, avg_rating, rating_count, coalesce(tag_count, 0) AS tag_count
FROM rated LEFT JOIN tagged USING (movie_id, genre)
