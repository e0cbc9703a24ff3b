SELECT movie_id, title, genres, avg_rating, rating_count,
    quality * 0.6::DOUBLE + popularity * 0.4::DOUBLE AS composite_score
FROM {{scaled_movie_metrics}}
