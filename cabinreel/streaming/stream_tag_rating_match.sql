SELECT DISTINCT user_id, movie_id, tag, make_timestamp(tags.epoch_s * 1000000) AS tagged_at,
    rating, make_timestamp(ratings.epoch_s * 1000000) AS rated_at
FROM tags JOIN ratings USING (user_id, movie_id)
WHERE tag IS NOT NULL AND rating IS NOT NULL AND abs(tags.epoch_s - ratings.epoch_s) <= 600
