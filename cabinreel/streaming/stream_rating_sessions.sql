WITH paced AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS pause
    FROM ratings
    WHERE epoch_s IS NOT NULL
),
numbered AS (
    SELECT *,
        sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY epoch_s) AS session_no
    FROM paced
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS started_at,
    make_timestamp(max(epoch_s) * 1000000) AS ended_at,
    count(*) AS event_count, avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, session_no
