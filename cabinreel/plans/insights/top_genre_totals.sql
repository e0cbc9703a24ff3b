SELECT genre, (row_number() OVER (ORDER BY count(rating) DESC, genre))::INTEGER AS rank,
    count(rating) AS total_ratings
FROM {{latest_ratings}} JOIN {{silver_movie_genres}} USING (movie_id)
GROUP BY genre
QUALIFY rank <= 10
