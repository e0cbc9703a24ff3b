SELECT movie_id, composite_score, picked_by, quota_genres
FROM {{catalog_picks}}
WHERE picked_by IN ('quota', 'backfill')
