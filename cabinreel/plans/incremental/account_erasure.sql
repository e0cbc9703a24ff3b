WITH erased AS (SELECT user_id FROM {{user_volume_anomalies}} WHERE is_anomaly),
other_ratings AS (SELECT * FROM ratings ANTI JOIN erased USING (user_id)),
other_tags AS (SELECT * FROM tags ANTI JOIN erased USING (user_id))
SELECT * FROM (
    WITH ratings AS (SELECT * FROM other_ratings), tags AS (SELECT * FROM other_tags)
    SELECT * FROM {{gold_movie_genre_metrics}}
)
