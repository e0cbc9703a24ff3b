SELECT movie_id, rating_count, avg_rating, rating_stddev,
    (rating_stddev - avg(rating_stddev) OVER ())
        / nullif(stddev_samp(rating_stddev) OVER (), 0) AS variance_z_score,
    variance_z_score < -3 AS is_suspicious
FROM {{movie_metrics}}
WHERE rating_count >= 10
