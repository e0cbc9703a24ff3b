SELECT count(*) AS movie_rows, (SELECT count(*) FROM {{silver_movie_genres}}) AS bridge_rows
FROM movies
