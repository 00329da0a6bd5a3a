WITH records AS (
    SELECT table_name, record_id, written_at::DATE AS written_date,
           date_diff('microsecond', written_at, synced_at) / 1e6 AS lag, count(*) AS deliveries
    FROM (
        SELECT 'feed_subscription' AS table_name, record_id, written_at, synced_at
            FROM feed_subscription
        UNION ALL SELECT 'feed_subscription_details', record_id, written_at, synced_at
            FROM feed_subscription_details
        UNION ALL SELECT 'feed_user', record_id, written_at, synced_at FROM feed_user
    )
    GROUP BY ALL
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, written_date ORDER BY lag) AS up_to,
           count(*) OVER (PARTITION BY table_name, written_date) AS total
    FROM records
)
SELECT table_name, written_date, sum(deliveries)::BIGINT AS deliveries, count(*) AS records,
       count(*) FILTER (lag > 86400) AS late_records, avg(lag) AS mean_lag_seconds,
       min(lag) FILTER (up_to >= 0.95 * total) AS p95_lag_seconds, max(lag) AS max_lag_seconds
FROM placed
GROUP BY ALL
