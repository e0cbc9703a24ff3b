SELECT count(*) AS raw_rows,
    (SELECT count(*) FROM {{latest_ratings}}) AS kept_rows,
    count(*) - count(DISTINCT (user_id, movie_id)) AS removed_rows
FROM ratings
