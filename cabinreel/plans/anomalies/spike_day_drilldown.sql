WITH rated AS (
    SELECT ts::DATE AS date, user_id, movie_id FROM {{silver_ratings}} WHERE rating IS NOT NULL
),
flagged AS (
    SELECT date, count(user_id) AS rating_count, count(DISTINCT user_id) AS user_count,
        count(DISTINCT movie_id) AS movie_count
    FROM {{daily_volume_anomalies}} LEFT JOIN rated USING (date)
    WHERE is_anomaly AND date IS NOT NULL
    GROUP BY date
),
top_movie AS (
    SELECT date, movie_id, count(*) AS n FROM rated GROUP BY date, movie_id
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY n DESC, movie_id) = 1
),
top_user AS (
    SELECT date, user_id, count(*) AS n FROM rated GROUP BY date, user_id
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY n DESC, user_id) = 1
)
SELECT date, rating_count, user_count, movie_count,
    movie_id AS top_movie_id, top_movie.n / rating_count AS top_movie_share,
    user_id AS top_user_id, top_user.n / rating_count AS top_user_share
FROM flagged LEFT JOIN top_movie USING (date) LEFT JOIN top_user USING (date)
