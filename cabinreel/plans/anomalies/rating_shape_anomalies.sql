WITH rated AS (SELECT movie_id, rating FROM {{latest_ratings}} WHERE rating IS NOT NULL),
usual AS (
    SELECT rating, count(*) / (SELECT count(*) FROM rated) AS share FROM rated GROUP BY rating
),
every_value AS (
    SELECT movie_id, rating_count, unnest((SELECT list(rating) FROM usual)) AS rating
    FROM {{movie_metrics}}
    WHERE rating_count >= 10
),
distances AS (
    SELECT movie_id, rating_count, sum(abs(coalesce(n, 0) / rating_count - share)) / 2 AS distance
    FROM every_value
    JOIN usual USING (rating)
    LEFT JOIN (SELECT movie_id, rating, count(*) AS n FROM rated GROUP BY ALL)
        USING (movie_id, rating)
    GROUP BY movie_id, rating_count
)
SELECT movie_id, rating_count, distance,
    (distance - avg(distance) OVER ()) / nullif(stddev_samp(distance) OVER (), 0) AS z_score,
    z_score > 3 AS is_suspicious
FROM distances
