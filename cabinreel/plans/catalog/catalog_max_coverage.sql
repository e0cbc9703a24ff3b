-- Each step holds the likes of the users who are still uncovered.
WITH RECURSIVE uncovered (pick_no, user_id, movie_id) AS (
    SELECT 1, user_id, movie_id FROM {{latest_ratings}} JOIN movies USING (movie_id)
    WHERE rating >= 4
    UNION ALL
    SELECT pick_no + 1, user_id, movie_id
    FROM (
        SELECT *, first_value(movie_id) OVER (ORDER BY fans DESC, movie_id) AS picked
        FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM uncovered)
    )
    WHERE pick_no < 100
    QUALIFY NOT bool_or(movie_id = picked) OVER (PARTITION BY user_id)
),
picks AS (
    SELECT pick_no, movie_id, count(*) AS new_users FROM uncovered
    GROUP BY pick_no, movie_id
    QUALIFY row_number() OVER (PARTITION BY pick_no ORDER BY new_users DESC, movie_id) = 1
)
SELECT *, (sum(new_users) OVER (ORDER BY pick_no))::BIGINT AS covered_users
FROM picks
