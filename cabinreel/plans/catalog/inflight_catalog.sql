SELECT * EXCLUDE (picked_by, quota_genres),
    if(picked_by IN ('quota', 'backfill'), 'genre_fill', picked_by) AS selection_reason
FROM {{catalog_picks}}
