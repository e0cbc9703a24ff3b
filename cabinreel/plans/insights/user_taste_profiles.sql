SELECT habits.*, favourite_genre, coalesce(n, 0) AS tag_count
FROM (
    SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating,
        stddev_samp(rating) AS rating_stddev, min(ts) AS first_rated, max(ts) AS last_rated
    FROM {{silver_ratings}}
    WHERE rating IS NOT NULL
    GROUP BY user_id
) habits
LEFT JOIN {{favourite_genres}} USING (user_id)
LEFT JOIN (SELECT user_id, count(tag) AS n FROM tags GROUP BY user_id) USING (user_id)
