SELECT movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY count(DISTINCT user_id) DESC, tag))::INTEGER
        AS rank,
    tag, count(DISTINCT user_id) AS user_count
FROM (SELECT movie_id, user_id, lower(trim(tag, ' ')) AS tag FROM tags)
WHERE tag <> ''
GROUP BY movie_id, tag
QUALIFY rank <= 5
