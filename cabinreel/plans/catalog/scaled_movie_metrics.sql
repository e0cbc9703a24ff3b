SELECT movie_id, title, genres, avg_rating, rating_count, quality, popularity
FROM (
    SELECT *,
        (avg_rating - min(avg_rating) OVER ())
            / nullif(max(avg_rating) OVER () - min(avg_rating) OVER (), 0) AS quality,
        (rating_count - min(rating_count) OVER ())
            / nullif(max(rating_count) OVER () - min(rating_count) OVER (), 0) AS popularity
    FROM {{movie_metrics}}
)
JOIN movies USING (movie_id)
