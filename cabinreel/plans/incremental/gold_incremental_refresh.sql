WITH all_ratings AS {{delivered_ratings}},
all_movies AS {{updated_movies}}
SELECT * FROM (
    WITH ratings AS (SELECT * FROM all_ratings), movies AS (SELECT * FROM all_movies)
    SELECT * FROM {{gold_movie_genre_metrics}}
)
