WITH dated AS (
    SELECT *, year(make_timestamp(epoch_s * 1000000))::INTEGER AS rated_in
    FROM ratings
    WHERE epoch_s IS NOT NULL
),
standing AS (
    SELECT movie_id, year, rating
    FROM (SELECT DISTINCT movie_id, rated_in AS year FROM dated) JOIN dated USING (movie_id)
    WHERE rated_in <= year
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, year, user_id ORDER BY epoch_s DESC, rating DESC NULLS LAST
    ) = 1
)
SELECT movie_id, year, count(rating) AS rating_count, avg(rating) AS avg_rating,
    rating_count BETWEEN 5 AND 49 AND avg_rating > 4 AS is_gem
FROM standing
GROUP BY movie_id, year
