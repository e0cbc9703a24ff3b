WITH RECURSIVE screened (user_id, rating_count, round_no, z_score) AS (
    SELECT user_id, rating_count, 1, z_score FROM {{user_volume_anomalies}}
    UNION ALL
    SELECT user_id, rating_count, round_no + 1,
        (rating_count - avg(rating_count) OVER ()) / nullif(stddev_samp(rating_count) OVER (), 0)
    FROM (SELECT *, max(abs(z_score)) OVER () AS worst FROM screened)
    WHERE abs(z_score) <= 3 AND worst > 3
)
SELECT * FROM screened WHERE abs(z_score) > 3
