SELECT min(ts) AS earliest, max(ts) AS latest
FROM {{silver_ratings}}
