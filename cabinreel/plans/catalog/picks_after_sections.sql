-- Reads `scored`, `recent` and `gems`, which the enclosing statement defines.
WITH quotas (genre, slots) AS (
    VALUES ('Drama', 12), ('Comedy', 12), ('Action', 10), ('Thriller', 8), ('Adventure', 7),
        ('Romance', 6), ('Sci-Fi', 6), ('Crime', 6), ('Children', 5), ('Fantasy', 4),
        ('Documentary', 2), ('Film-Noir', 2)
),
remaining AS (
    SELECT * FROM scored ANTI JOIN recent USING (movie_id) ANTI JOIN gems USING (movie_id)
),
by_quota AS (
    SELECT movie_id, string_agg(genre, '|' ORDER BY genre) AS quota_genres
    FROM (
        SELECT movie_id, genre
        FROM remaining JOIN {{distinct_movie_genres}} USING (movie_id) JOIN quotas USING (genre)
        QUALIFY row_number() OVER (PARTITION BY genre ORDER BY place) <= slots
    )
    GROUP BY movie_id
),
backfill AS (
    SELECT movie_id FROM remaining ANTI JOIN by_quota USING (movie_id)
    QUALIFY row_number() OVER (ORDER BY place) <= 80 - (SELECT count(*) FROM by_quota)
),
picks (movie_id, picked_by, quota_genres) AS (
    SELECT movie_id, 'quota', quota_genres FROM by_quota
    UNION ALL SELECT movie_id, 'recent_blockbuster', NULL FROM recent
    UNION ALL SELECT movie_id, 'hidden_gem', NULL FROM gems
    UNION ALL SELECT movie_id, 'backfill', NULL FROM backfill
)
SELECT movie_id, title, genres, avg_rating, rating_count, composite_score, picked_by, quota_genres
FROM picks JOIN scored USING (movie_id)
