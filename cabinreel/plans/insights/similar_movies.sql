WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM {{latest_ratings}}
    WHERE rating >= 4
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_fans,
        count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans
    HAVING count(*) >= 5
)
SELECT movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id))::INTEGER
        AS rank,
    similar_movie_id, shared_fans, similarity
FROM pairs
QUALIFY rank <= 10
