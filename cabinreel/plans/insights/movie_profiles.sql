WITH rated AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, median(rating) AS median_rating,
        min(ts) AS first_rated, max(ts) AS last_rated
    FROM {{silver_ratings}}
    WHERE rating IS NOT NULL
    GROUP BY movie_id
),
tagged AS (SELECT movie_id, count(tag) AS n FROM tags GROUP BY movie_id)
SELECT movie_id, title, release_year, imdb_id, tmdb_id, coalesce(rated.n, 0) AS rating_count,
    avg_rating, median_rating, first_rated, last_rated, coalesce(tagged.n, 0) AS tag_count
FROM {{silver_movie_years}}
LEFT JOIN links USING (movie_id)
LEFT JOIN rated USING (movie_id)
LEFT JOIN tagged USING (movie_id)
