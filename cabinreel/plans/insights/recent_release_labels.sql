SELECT movie_id, replace(title, ' (' || release_year || ')', '') AS label, avg_rating, rating_count
FROM {{recent_releases}}
ORDER BY rating_count DESC, avg_rating DESC NULLS LAST, movie_id
LIMIT 10
