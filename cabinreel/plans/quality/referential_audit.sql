SELECT movie_id, issue, count(*) AS row_count
FROM (
    SELECT movie_id, 'rated_unlisted' AS issue FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT movie_id, 'tagged_unlisted' FROM tags ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT movie_id, 'linked_unlisted' FROM links ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT movie_id, 'no_link' FROM movies ANTI JOIN links USING (movie_id)
    UNION ALL SELECT movie_id, 'unused'
    FROM movies ANTI JOIN ratings USING (movie_id) ANTI JOIN tags USING (movie_id)
)
GROUP BY movie_id, issue
