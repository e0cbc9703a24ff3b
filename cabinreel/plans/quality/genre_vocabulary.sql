SELECT DISTINCT genre
FROM {{silver_movie_genres}}
