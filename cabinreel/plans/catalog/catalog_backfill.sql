SELECT * EXCLUDE (picked_by, quota_genres)
FROM {{catalog_picks}}
WHERE picked_by = 'backfill'
