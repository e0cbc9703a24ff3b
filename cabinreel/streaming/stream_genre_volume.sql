SELECT start_date, genre, count(*) AS rating_count, avg(rating) AS avg_rating
FROM (
    SELECT make_timestamp(epoch_s * 1000000)::DATE - unnest(range(7))::INTEGER AS start_date,
        genre, rating
    FROM rating_updates JOIN {{distinct_movie_genres}} USING (movie_id)
    WHERE rating IS NOT NULL AND epoch_s IS NOT NULL
)
GROUP BY start_date, genre
