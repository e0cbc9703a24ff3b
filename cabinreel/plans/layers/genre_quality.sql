SELECT genre,
    round(avg(avg_rating)::DECIMAL(30, 12), 3)::DOUBLE AS mean_avg_rating,
    count(*) AS movie_count
FROM {{movie_metrics}} JOIN {{distinct_movie_genres}} USING (movie_id)
GROUP BY genre
