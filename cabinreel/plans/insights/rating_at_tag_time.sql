SELECT t.user_id, t.movie_id, t.tag, t.epoch_s, r.rating, r.epoch_s AS rated_epoch_s
FROM (SELECT *, row_number() OVER () AS tag_no FROM tags) t
LEFT JOIN ratings r ON r.user_id = t.user_id AND r.movie_id = t.movie_id AND r.epoch_s <= t.epoch_s
QUALIFY row_number() OVER (
    PARTITION BY tag_no ORDER BY r.epoch_s DESC, r.rating DESC NULLS LAST
) = 1
