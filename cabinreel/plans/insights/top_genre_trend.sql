SELECT genre, year(ts)::INTEGER AS year, count(rating) AS rating_count, rank
FROM {{silver_ratings}}
JOIN {{silver_movie_genres}} USING (movie_id)
JOIN {{top_genre_totals}} USING (genre)
GROUP BY ALL
