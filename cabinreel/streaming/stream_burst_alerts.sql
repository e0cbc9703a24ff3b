SELECT user_id, date_trunc('minute', make_timestamp(epoch_s * 1000000)) AS minute_start,
    count(DISTINCT movie_id) AS movie_count
FROM ratings
WHERE epoch_s IS NOT NULL
GROUP BY user_id, minute_start
HAVING movie_count >= 10
