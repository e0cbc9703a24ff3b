SELECT (year(ts) - release_year)::INTEGER AS age_years, count(*) AS rating_count,
    count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM {{silver_ratings}} JOIN {{silver_movie_years}} USING (movie_id)
WHERE rating IS NOT NULL AND ts IS NOT NULL AND release_year IS NOT NULL
GROUP BY age_years
