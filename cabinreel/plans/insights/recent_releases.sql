SELECT movie_id, title, release_year, avg_rating, rating_count, latest_year, cutoff_year
FROM {{movie_metrics}}
JOIN {{silver_movie_years}} USING (movie_id)
JOIN {{recency_cutoff}} ON release_year >= cutoff_year
