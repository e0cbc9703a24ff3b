SELECT *
FROM (
    SELECT movie_id, title, genres, 0 AS batch_no FROM movies
    UNION ALL
    SELECT movie_id, title, genres, batch_no FROM movie_updates
)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY batch_no DESC) = 1
