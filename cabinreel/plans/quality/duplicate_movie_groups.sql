WITH RECURSIVE listed AS (
    SELECT movie_id, nullif(lower(trim(title, ' ')), '') AS name, imdb_id, tmdb_id
    FROM movies LEFT JOIN links USING (movie_id)
),
matches (movie_id, other_id) AS (
    SELECT a.movie_id, b.movie_id FROM listed a JOIN listed b USING (name)
    UNION SELECT a.movie_id, b.movie_id FROM listed a JOIN listed b USING (imdb_id)
    UNION SELECT a.movie_id, b.movie_id FROM listed a JOIN listed b USING (tmdb_id)
),
reachable (movie_id, other_id) AS (
    SELECT * FROM matches
    UNION
    SELECT r.movie_id, m.other_id FROM reachable r JOIN matches m ON m.movie_id = r.other_id
)
SELECT movie_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY movie_id
HAVING count(*) > 1
