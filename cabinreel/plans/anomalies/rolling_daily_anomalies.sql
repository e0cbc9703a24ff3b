WITH counted AS (
    SELECT ts::DATE AS date, count(*) AS n FROM {{silver_ratings}}
    WHERE rating IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counted
),
days AS (SELECT date, coalesce(n, 0) AS rating_count FROM calendar LEFT JOIN counted USING (date))
SELECT date, rating_count,
    CASE WHEN count(*) OVER recent = 28 THEN avg(rating_count) OVER recent END AS baseline_mean,
    (rating_count - baseline_mean) / nullif(stddev_samp(rating_count) OVER recent, 0) AS z_score,
    abs(z_score) > 3 AS is_anomaly
FROM days
WINDOW recent AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
