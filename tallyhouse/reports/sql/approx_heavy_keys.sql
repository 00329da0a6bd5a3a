SELECT table_name, column_name, value,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS n, count(*) AS estimated_rows
FROM (
    SELECT 'raw_subscription_details', 'user_id', user_id FROM raw_subscription_details
    UNION ALL SELECT 'raw_credit_card', 'credit_card_number', credit_card_number
        FROM raw_credit_card
    UNION ALL SELECT 'raw_stripe', 'valid_card', valid_card FROM raw_stripe
) AS watched (table_name, column_name, value)
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY estimated_rows > 0.001 * n
