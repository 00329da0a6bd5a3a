WITH stamped AS (
    SELECT DISTINCT user_id, id, plan, status,
           CASE WHEN strftime(TRY_CAST(dt_current_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
               = dt_current_timestamp
                     AND length(dt_current_timestamp) = 19 AND dt_current_timestamp >= '0001'
                THEN TRY_CAST(dt_current_timestamp AS TIMESTAMP)
           END AS stamp
    FROM raw_subscription
)
SELECT *,
       row_number() OVER (
           PARTITION BY user_id ORDER BY stamp, id NULLS FIRST, plan NULLS FIRST, status NULLS FIRST
       ) AS step
FROM stamped
WHERE user_id IS NOT NULL AND stamp IS NOT NULL
