WITH broken (rule_name, bad_rows) AS (
    SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL
    SELECT 'null_time', count(*) FROM ratings WHERE epoch_s IS NULL
    UNION ALL
    SELECT 'off_scale', count(*) FROM ratings
    WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL
    SELECT 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'before_release', count(*) FROM ratings JOIN {{silver_movie_years}} USING (movie_id)
    WHERE year(make_timestamp(epoch_s * 1000000)) < release_year
    UNION ALL
    SELECT 'resent', count(*) - count(DISTINCT (user_id, movie_id, rating, epoch_s)) FROM ratings
    UNION ALL
    SELECT 'superseded', count(*) - count(DISTINCT (user_id, movie_id))
    FROM (SELECT DISTINCT * FROM ratings)
)
SELECT rule_name, bad_rows, bad_rows / (SELECT nullif(count(*), 0) FROM ratings) AS bad_share
FROM broken
