SELECT user_id, count(rating) AS rating_count
FROM {{latest_ratings}}
GROUP BY user_id
