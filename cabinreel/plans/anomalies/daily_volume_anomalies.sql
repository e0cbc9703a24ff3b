SELECT date, rating_count,
    (rating_count - avg(rating_count) OVER ())
        / nullif(stddev_samp(rating_count) OVER (), 0) AS z_score,
    abs(z_score) > 3 AS is_anomaly
FROM (SELECT ts::DATE AS date, count(rating) AS rating_count FROM {{silver_ratings}} GROUP BY 1)
