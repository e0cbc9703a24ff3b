SELECT DISTINCT movie_id, genre
FROM {{silver_movie_genres}}
