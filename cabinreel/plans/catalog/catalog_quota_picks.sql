SELECT * EXCLUDE (picked_by)
FROM {{catalog_picks}}
WHERE picked_by = 'quota'
