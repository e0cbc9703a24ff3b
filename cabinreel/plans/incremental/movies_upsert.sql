WITH updated AS {{updated_movies}}
SELECT * FROM (
    WITH movies AS (SELECT * FROM updated),
    labels AS (SELECT movie_id, count(*) AS n FROM {{silver_movie_genres}} GROUP BY movie_id)
    SELECT dated.*, coalesce(n, 0) AS bridge_rows, batch_no
    FROM {{silver_movie_years}} dated JOIN movies USING (movie_id) LEFT JOIN labels USING (movie_id)
)
