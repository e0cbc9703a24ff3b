SELECT user_id, rating_count,
    (rating_count - avg(rating_count) OVER ())
        / nullif(stddev_samp(rating_count) OVER (), 0) AS z_score,
    abs(z_score) > 3 AS is_anomaly
FROM {{user_rating_counts}}
