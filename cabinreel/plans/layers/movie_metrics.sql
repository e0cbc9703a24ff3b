SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS rating_count,
    stddev_samp(rating) AS rating_stddev
FROM {{latest_ratings}}
GROUP BY movie_id
