SELECT movie_id, n AS rating_count, mean AS avg_rating, clean_count, clean_avg_rating,
    n BETWEEN 5 AND 49 AND mean > 4 AS was_gem,
    clean_count BETWEEN 5 AND 49 AND clean_avg_rating > 4 AS is_gem
FROM (
    SELECT movie_id, count(*) AS n, avg(rating) AS mean,
        count(*) FILTER (NOT is_anomaly) AS clean_count,
        avg(rating) FILTER (NOT is_anomaly) AS clean_avg_rating
    FROM {{latest_ratings}} JOIN {{user_volume_anomalies}} USING (user_id)
    WHERE rating IS NOT NULL
    GROUP BY movie_id
    HAVING bool_or(is_anomaly)
)
