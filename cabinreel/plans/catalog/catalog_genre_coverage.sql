SELECT genre, count(*) AS movie_count
FROM {{inflight_catalog}} JOIN {{silver_movie_genres}} USING (movie_id)
GROUP BY genre
