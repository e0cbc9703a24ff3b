SELECT movie_id, title, genres,
    try_cast(regexp_extract(title, '\(([0-9]{4})\)[ \t\n\v\f\r]*$', 1) AS INTEGER) AS release_year
FROM movies
