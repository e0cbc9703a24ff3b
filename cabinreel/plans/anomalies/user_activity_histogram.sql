WITH users AS {{user_rating_counts}},
extent AS (
    SELECT if(min(rating_count) = max(rating_count), 0.5, 0) AS margin,
        min(rating_count) - margin AS low, max(rating_count) + margin AS high
    FROM users
),
bins AS (SELECT unnest(range(50))::INTEGER AS bin, low, high FROM extent WHERE low IS NOT NULL)
SELECT bin, low + bin * (high - low) / 50 AS bin_start,
    low + (bin + 1) * (high - low) / 50 AS bin_end, count(user_id) AS user_count
FROM bins LEFT JOIN users
    ON (rating_count - low) * 50 >= bin * (high - low)
    AND ((rating_count - low) * 50 < (bin + 1) * (high - low) OR bin = 49)
GROUP BY bin, low, high
