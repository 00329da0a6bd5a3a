-- uses: current_subscription_rows
WITH cancelled AS (
    SELECT user_id,
           CASE WHEN strftime(TRY_CAST(dt_current_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
               = dt_current_timestamp
                     AND length(dt_current_timestamp) = 19 AND dt_current_timestamp >= '0001'
                THEN TRY_CAST(dt_current_timestamp AS TIMESTAMP)
           END AS stamp
    FROM current_subscription_rows
    WHERE status = 'Cancelled'
),
due AS (SELECT user_id FROM cancelled WHERE stamp < TIMESTAMP '2024-10-01 00:00:00'),
counted (table_name, rows_before, rows_deleted, users_deleted) AS (
    SELECT 'raw_bank', count(*), count(due.user_id), count(DISTINCT due.user_id)
        FROM raw_bank LEFT JOIN due USING (user_id)
    UNION ALL SELECT 'raw_credit_card', count(*), count(due.user_id), count(DISTINCT due.user_id)
        FROM raw_credit_card LEFT JOIN due USING (user_id)
    UNION ALL SELECT 'raw_stripe', count(*), count(due.user_id), count(DISTINCT due.user_id)
        FROM raw_stripe LEFT JOIN due USING (user_id)
    UNION ALL SELECT 'raw_subscription', count(*), count(due.user_id), count(DISTINCT due.user_id)
        FROM raw_subscription LEFT JOIN due USING (user_id)
    UNION ALL SELECT 'raw_subscription_details',
        count(*), count(due.user_id), count(DISTINCT due.user_id)
        FROM raw_subscription_details LEFT JOIN due USING (user_id)
    UNION ALL SELECT 'raw_user', count(*), count(due.user_id), count(DISTINCT due.user_id)
        FROM raw_user LEFT JOIN due USING (user_id)
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted
