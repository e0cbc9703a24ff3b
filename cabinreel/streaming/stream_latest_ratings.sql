SELECT user_id, movie_id, rating, ts, rows_seen
FROM {{silver_ratings}}
JOIN (SELECT user_id, movie_id, count(*) AS rows_seen FROM ratings GROUP BY ALL)
    USING (user_id, movie_id)
