WITH listed AS {{duplicate_movie_groups}},
regrouped AS (
    SELECT user_id, group_id AS movie_id, rating, epoch_s FROM ratings JOIN listed USING (movie_id)
),
pooled AS (WITH ratings AS (SELECT * FROM regrouped) SELECT * FROM {{movie_metrics}}),
listings AS (
    SELECT group_id, group_size, count(rating_count) AS gem_listings
    FROM listed LEFT JOIN {{hidden_gems}} USING (movie_id)
    GROUP BY group_id, group_size
)
SELECT listings.*, rating_count, avg_rating,
    rating_count BETWEEN 5 AND 49 AND avg_rating > 4 AS is_gem
FROM listings JOIN pooled ON movie_id = group_id
