SELECT user_id, genre AS favourite_genre
FROM {{latest_ratings}} JOIN {{distinct_movie_genres}} USING (movie_id)
WHERE rating >= 4
GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
