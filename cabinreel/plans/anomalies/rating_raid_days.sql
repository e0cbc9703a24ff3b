WITH rated AS (
    SELECT movie_id, ts::DATE AS date, rating FROM {{silver_ratings}}
    WHERE rating IS NOT NULL AND ts IS NOT NULL
),
busy AS (
    SELECT movie_id, date, count(*) AS day_count, avg(rating) AS day_mean
    FROM rated
    GROUP BY movie_id, date
    HAVING count(*) >= 10
)
SELECT busy.movie_id, busy.date, day_count, day_mean,
    count(*) AS prior_count, avg(rating) AS prior_mean
FROM busy JOIN rated ON rated.movie_id = busy.movie_id AND rated.date < busy.date
GROUP BY busy.movie_id, busy.date, day_count, day_mean
HAVING prior_count >= 10 AND abs(day_mean - prior_mean) >= 1.5
