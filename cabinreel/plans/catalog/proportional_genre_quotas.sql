WITH popular AS (
    SELECT genre, rank,
        76 * total_ratings // nullif(sum(total_ratings) OVER (), 0) AS whole,
        76 * total_ratings % nullif(sum(total_ratings) OVER (), 0) AS remainder
    FROM {{top_genre_totals}}
),
niches AS (
    SELECT genre FROM {{gem_genre_lift}} ANTI JOIN popular USING (genre)
    WHERE over_representation > 1 AND genre IN {{standard_genres}}
    ORDER BY over_representation DESC, genre
    LIMIT 2
)
SELECT genre, 'volume' AS basis,
    coalesce(whole + if(
        row_number() OVER (ORDER BY remainder DESC, rank) <= 76 - sum(whole) OVER (), 1, 0
    ), 0)::INTEGER AS slots
FROM popular
UNION ALL
SELECT genre, 'gem_lift', 2 FROM niches
