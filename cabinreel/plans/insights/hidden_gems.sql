SELECT movie_id, avg_rating, rating_count, title
FROM {{movie_metrics}} JOIN movies USING (movie_id)
WHERE rating_count BETWEEN 5 AND 49 AND avg_rating > 4
