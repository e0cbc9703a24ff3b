WITH received AS (SELECT *, 0 AS batch_no FROM ratings UNION ALL BY NAME SELECT * FROM rating_updates),
listings AS (SELECT movie_id, 0 AS batch_no FROM movies UNION SELECT movie_id, batch_no FROM movie_updates),
gaps AS (
    SELECT d.batch_no, abs(
        avg((r.rating <= v.rating)::INT) FILTER (r.batch_no = d.batch_no)
            - avg((r.rating <= v.rating)::INT) FILTER (r.batch_no < d.batch_no)
    ) AS gap
    FROM (SELECT DISTINCT batch_no FROM rating_updates) d, (SELECT DISTINCT rating FROM received) v,
        received r
    GROUP BY d.batch_no, v.rating
),
judged AS (
    SELECT batch_no, rating,
        NOT EXISTS (FROM received r WHERE r.user_id = u.user_id AND r.batch_no < u.batch_no) AS is_new,
        NOT EXISTS (FROM listings l WHERE l.movie_id = u.movie_id AND l.batch_no <= u.batch_no)
            AS is_unknown
    FROM rating_updates u
)
SELECT batch_no, count(*) AS row_count, avg((rating IS NULL)::INT) AS null_rating_share,
    avg(is_new::INT) AS new_user_share, avg(is_unknown::INT) AS unknown_movie_share,
    avg(rating) AS avg_rating,
    (SELECT avg(r.rating) FROM received r WHERE r.batch_no < judged.batch_no) AS prior_avg_rating,
    (SELECT max(gap) FROM gaps WHERE gaps.batch_no = judged.batch_no) AS rating_distance
FROM judged
GROUP BY batch_no
