SELECT user_id, movie_id, tag, make_timestamp(epoch_s * 1000000) AS ts
FROM tags
