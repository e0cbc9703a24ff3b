WITH scores AS (SELECT composite_score AS score FROM {{inflight_catalog}}),
extent AS (
    SELECT if(min(score) = max(score), 0.5, 0) AS margin,
        min(score) - margin AS low, max(score) + margin AS high
    FROM scores
),
bins AS (
    SELECT bin, low + bin * (high - low) / 20 AS bin_start,
        low + (bin + 1) * (high - low) / 20 AS bin_end
    FROM (SELECT unnest(range(20))::INTEGER AS bin, low, high FROM extent WHERE low IS NOT NULL)
)
SELECT bin, bin_start, bin_end, count(score) AS movie_count
FROM bins LEFT JOIN scores ON score >= bin_start AND (score < bin_end OR bin = 19)
GROUP BY bin, bin_start, bin_end
