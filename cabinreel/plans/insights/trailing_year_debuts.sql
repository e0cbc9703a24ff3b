SELECT movie_id, title, make_timestamp(debut * 1000000) AS first_rated, rating_count, avg_rating
FROM (SELECT movie_id, min(epoch_s) AS debut FROM ratings GROUP BY movie_id)
JOIN movies USING (movie_id)
JOIN {{movie_metrics}} USING (movie_id)
WHERE debut > (SELECT max(epoch_s) - 365 * 86400 FROM ratings)
