WITH RECURSIVE rated AS {{latest_ratings}},
nearby AS (SELECT *, epoch_s // 60 + unnest([-1, 0, 1]) AS minute FROM rated),
partners (user_id, other_id) AS (
    SELECT a.user_id, b.user_id
    FROM rated a JOIN nearby b
        ON a.movie_id = b.movie_id AND a.rating = b.rating AND a.epoch_s // 60 = b.minute
    WHERE a.user_id <> b.user_id AND abs(a.epoch_s - b.epoch_s) <= 60
    GROUP BY a.user_id, b.user_id
    HAVING count(*) >= 5
),
reachable (user_id, other_id) AS (
    SELECT * FROM partners
    UNION
    SELECT r.user_id, p.other_id FROM reachable r JOIN partners p ON p.user_id = r.other_id
)
SELECT user_id, min(other_id) AS ring_id, count(*) AS ring_size, partner_count
FROM reachable
JOIN (SELECT user_id, count(*) AS partner_count FROM partners GROUP BY user_id) USING (user_id)
GROUP BY user_id, partner_count
