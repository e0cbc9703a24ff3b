WITH delivered AS {{delivered_ratings}},
versions AS (
    SELECT touched.batch_no, user_id, movie_id, rating, epoch_s
    FROM (SELECT DISTINCT user_id, movie_id, batch_no FROM delivered) touched
    JOIN delivered USING (user_id, movie_id)
    WHERE delivered.batch_no <= touched.batch_no
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, touched.batch_no
        ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST
    ) = 1
)
SELECT batch_no, user_id, movie_id,
    if(row_number() OVER history = 1, 'insert', 'update') AS change_type,
    lag(rating) OVER history AS old_rating, lag(epoch_s) OVER history AS old_epoch_s,
    rating AS new_rating, epoch_s AS new_epoch_s
FROM versions
WINDOW history AS (PARTITION BY user_id, movie_id ORDER BY batch_no)
QUALIFY batch_no > 0 AND (
    change_type = 'insert'
    OR old_rating IS DISTINCT FROM new_rating
    OR old_epoch_s IS DISTINCT FROM new_epoch_s
)
