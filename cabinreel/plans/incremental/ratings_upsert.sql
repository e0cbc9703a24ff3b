SELECT user_id, movie_id, rating, make_timestamp(epoch_s * 1000000) AS ts, batch_no
FROM {{delivered_ratings}}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST, batch_no
) = 1
