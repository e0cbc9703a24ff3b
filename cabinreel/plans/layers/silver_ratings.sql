SELECT user_id, movie_id, rating, make_timestamp(epoch_s * 1000000) AS ts
FROM {{latest_ratings}}
