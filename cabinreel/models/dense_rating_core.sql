-- Each step drops the ratings of thin users and movies, until a step finds none.
WITH RECURSIVE peeled (user_id, movie_id, rating, is_stable) AS (
    SELECT user_id, movie_id, rating, false FROM {{latest_ratings}} WHERE rating IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, rating, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 20
            AND count(*) OVER (PARTITION BY movie_id) >= 10 AS stays
        FROM peeled
        WHERE NOT is_stable
    )
    QUALIFY stays
)
SELECT user_id, movie_id, rating FROM peeled WHERE is_stable
