SELECT user_id, movie_id, rating, epoch_s, 0 AS batch_no FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, epoch_s, batch_no FROM rating_updates
