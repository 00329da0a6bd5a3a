SELECT 'raw_credit_card' AS table_name, id, user_id FROM raw_credit_card
UNION ALL SELECT 'raw_subscription', id, user_id FROM raw_subscription
