WITH cutoffs AS (
    SELECT batch_no, (
        SELECT max(epoch_s) - 7 * 86400 FROM rating_updates earlier
        WHERE earlier.batch_no < deliveries.batch_no
    ) AS cutoff_epoch_s
    FROM (SELECT DISTINCT batch_no FROM rating_updates) deliveries
)
SELECT batch_no, cutoff_epoch_s,
    count(*) FILTER (epoch_s >= coalesce(cutoff_epoch_s, epoch_s)) AS on_time_rows,
    count(*) FILTER (epoch_s < cutoff_epoch_s) AS late_rows,
    count(*) FILTER (epoch_s IS NULL) AS untimed_rows
FROM rating_updates JOIN cutoffs USING (batch_no)
GROUP BY batch_no, cutoff_epoch_s
