SELECT *
FROM (SELECT movie_id, title, genres, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> '(no genres listed)'
