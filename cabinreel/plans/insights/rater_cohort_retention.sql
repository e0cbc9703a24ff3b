WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(epoch_s * 1000000))::DATE AS month
    FROM ratings
    WHERE epoch_s IS NOT NULL
),
joined AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM active
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN joined USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
