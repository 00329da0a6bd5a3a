-- uses: load_stamp_log
WITH loads AS (
    SELECT table_name, time_bucket(INTERVAL 2 HOUR, max(loaded_at)) AS last_load
    FROM unnest(['raw_bank', 'raw_credit_card', 'raw_stripe', 'raw_subscription', 'raw_user'])
        AS stamped (table_name)
    LEFT JOIN load_stamp_log USING (table_name)
    GROUP BY table_name
)
SELECT *, date_diff('hour', last_load, max(last_load) OVER ()) // 2 AS loads_behind FROM loads
