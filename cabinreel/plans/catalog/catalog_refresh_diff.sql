WITH all_ratings AS {{delivered_ratings}},
all_movies AS {{updated_movies}},
earlier AS {{inflight_catalog}},
later AS (
    WITH ratings AS (SELECT * FROM all_ratings), movies AS (SELECT * FROM all_movies)
    SELECT * FROM {{inflight_catalog}}
)
SELECT movie_id, all_movies.title,
    earlier.selection_reason AS old_reason, later.selection_reason AS new_reason,
    CASE
        WHEN old_reason = new_reason THEN 'kept'
        WHEN old_reason <> new_reason THEN 'moved'
        WHEN old_reason IS NULL THEN 'added'
        ELSE 'removed'
    END AS change_type
FROM earlier FULL JOIN later USING (movie_id) JOIN all_movies USING (movie_id)
