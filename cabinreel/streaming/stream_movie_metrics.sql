SELECT movie_id, rating_count, avg_rating,
    rating_count BETWEEN 5 AND 49 AND avg_rating > 4 AS is_gem
FROM {{movie_metrics}}
