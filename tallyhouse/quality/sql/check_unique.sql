SELECT *, count(*) AS n
FROM (
    SELECT 'raw_user' AS table_name, 'user_id' AS column_name, user_id AS value FROM raw_user
    UNION ALL SELECT 'raw_bank', 'id', id::VARCHAR FROM raw_bank
    UNION ALL SELECT 'raw_credit_card', 'id', id::VARCHAR FROM raw_credit_card
    UNION ALL SELECT 'raw_stripe', 'id', id::VARCHAR FROM raw_stripe
    UNION ALL SELECT 'raw_subscription', 'id', id::VARCHAR FROM raw_subscription
    UNION ALL SELECT 'raw_subscription_details', 'id', id::VARCHAR FROM raw_subscription_details
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
