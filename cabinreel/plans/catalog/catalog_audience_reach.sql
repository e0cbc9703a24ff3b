SELECT favourite_genre AS taste, count(*) AS user_count,
    count(*) FILTER (titles > 0) AS reached_users, reached_users / user_count AS reach,
    avg(titles) AS avg_liked_titles
FROM (
    SELECT user_id, count(selection_reason) AS titles
    FROM {{latest_ratings}} LEFT JOIN {{inflight_catalog}} USING (movie_id)
    WHERE rating >= 4
    GROUP BY user_id
)
LEFT JOIN {{favourite_genres}} USING (user_id)
GROUP BY favourite_genre
