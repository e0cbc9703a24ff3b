WITH counted (detector, total, flagged) AS (
    SELECT 'user_volume', count(*), count(*) FILTER (is_anomaly) FROM {{user_volume_anomalies}}
    UNION ALL
    SELECT 'daily_volume', count(*), count(*) FILTER (is_anomaly) FROM {{daily_volume_anomalies}}
    UNION ALL
    SELECT 'uniform_ratings', count(*), count(*) FILTER (is_suspicious)
    FROM {{uniform_rating_anomalies}}
)
SELECT detector, total, flagged, flagged / nullif(total, 0) AS flagged_share
FROM counted
