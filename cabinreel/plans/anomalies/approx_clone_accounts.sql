WITH seen AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
    QUALIFY size >= 20
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_movies,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM seen a JOIN seen b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
