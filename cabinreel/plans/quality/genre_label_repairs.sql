WITH labels AS {{distinct_movie_genres}},
standard AS {{standard_genres}},
repairs AS (
    SELECT movie_id, genre, standard_genre
    FROM labels
    ANTI JOIN standard known ON genre = known.standard_genre
    LEFT JOIN standard ON
        levenshtein(lower(trim(genre, ' ')), lower(standard_genre)) * 4 <= length(standard_genre)
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, genre
        ORDER BY levenshtein(lower(trim(genre, ' ')), lower(standard_genre)), standard_genre
    ) = 1
)
SELECT repairs.genre, standard_genre, count(*) AS movie_count,
    count(standard_genre) - count(labels.genre) AS gained_movies
FROM repairs
LEFT JOIN labels ON labels.movie_id = repairs.movie_id AND labels.genre = standard_genre
GROUP BY repairs.genre, standard_genre
