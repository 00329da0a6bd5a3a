WITH as_text AS (
    SELECT 'raw_bank' AS table_name, id, user_id, dt_current_timestamp FROM raw_bank
    UNION ALL SELECT 'raw_credit_card', id, user_id, dt_current_timestamp FROM raw_credit_card
    UNION ALL SELECT 'raw_stripe', id, user_id, dt_current_timestamp FROM raw_stripe
    UNION ALL SELECT 'raw_subscription', id, user_id, dt_current_timestamp FROM raw_subscription
),
stamps AS (
    SELECT table_name, id, user_id,
           CASE WHEN strftime(TRY_CAST(dt_current_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
               = dt_current_timestamp
                     AND length(dt_current_timestamp) = 19 AND dt_current_timestamp >= '0001'
                THEN TRY_CAST(dt_current_timestamp AS TIMESTAMP)
           END AS loaded_at
    FROM as_text
    UNION ALL
    SELECT 'raw_user', id, user_id,
           CASE WHEN dt_current_timestamp BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(dt_current_timestamp * 1000000)
           END
    FROM raw_user
)
SELECT *, epoch(loaded_at)::BIGINT AS epoch_seconds,
       strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS stamp_text
FROM stamps
