SELECT user_id, movie_id, rating, epoch_s
FROM ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST
) = 1
