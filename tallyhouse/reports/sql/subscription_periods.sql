-- uses: subscription_timeline
WITH states AS (
    SELECT DISTINCT ON (user_id, stamp) *
    FROM subscription_timeline
    ORDER BY user_id, stamp, step DESC
),
changes AS (
    SELECT *
    FROM states
    QUALIFY [plan, status] IS DISTINCT FROM
        lag([plan, status]) OVER (PARTITION BY user_id ORDER BY stamp)
)
SELECT user_id, row_number() OVER in_time AS version, plan, status, stamp AS valid_from,
       lead(stamp) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY stamp)
