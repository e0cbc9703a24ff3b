WITH gold AS {{gold_movie_genre_metrics}},
measured AS (
    SELECT 'avg_rating' AS metric, avg_rating AS x FROM gold
    UNION ALL SELECT 'rating_count', rating_count FROM gold
    UNION ALL SELECT 'tag_count', tag_count FROM gold
)
SELECT metric, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, max(x) AS max_value
FROM (VALUES ('avg_rating'), ('rating_count'), ('tag_count')) AS metrics (metric)
LEFT JOIN measured USING (metric)
GROUP BY metric
