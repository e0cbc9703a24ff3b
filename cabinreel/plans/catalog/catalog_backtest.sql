WITH divided AS (
    SELECT *, epoch_s > (SELECT max(epoch_s) - 365 * 86400 FROM ratings) AS is_later FROM ratings
),
chosen AS (
    WITH ratings AS (SELECT * FROM divided WHERE NOT is_later) SELECT * FROM {{inflight_catalog}}
),
later AS (WITH ratings AS (SELECT * FROM divided WHERE is_later) SELECT * FROM {{movie_metrics}})
SELECT movie_id, selection_reason, chosen.avg_rating, chosen.rating_count,
    coalesce(later.rating_count, 0) AS later_count, later.avg_rating AS later_avg_rating
FROM chosen LEFT JOIN later USING (movie_id)
