-- uses: load_stamp_log
WITH users AS (
    SELECT time_bucket(INTERVAL 2 HOUR, min(loaded_at)) AS load_start, list(table_name) AS present
    FROM (
        SELECT table_name, user_id, loaded_at FROM load_stamp_log
        UNION ALL SELECT 'raw_subscription_details', user_id, NULL FROM raw_subscription_details
    )
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(DISTINCT table_name) < 6
)
SELECT load_start,
       array_to_string(list_filter(
           ['raw_bank', 'raw_credit_card', 'raw_stripe', 'raw_subscription',
            'raw_subscription_details', 'raw_user'],
           lambda name: NOT list_contains(present, name)
       ), ',') AS missing_tables,
       count(*) AS users
FROM users
GROUP BY 1, 2
