WITH days AS (
    SELECT make_timestamp(epoch_s * 1000000)::DATE AS date, count(*) AS event_count
    FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND epoch_s IS NOT NULL)
    GROUP BY 1
)
SELECT date, event_count,
    (event_count - avg(event_count) OVER ())
        / nullif(stddev_samp(event_count) OVER (), 0) AS z_score,
    abs(z_score) > 3 AS is_anomaly
FROM days
