SELECT movie_id, title, rating_count, avg_rating, rating_stddev, variance_z_score
FROM {{uniform_rating_anomalies}} JOIN movies USING (movie_id)
WHERE is_suspicious
