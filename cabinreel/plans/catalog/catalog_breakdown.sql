SELECT selection_reason, count(*) AS movie_count
FROM {{inflight_catalog}}
GROUP BY selection_reason
