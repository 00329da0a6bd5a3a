SELECT 'raw_user' AS table_name, 'user_id' AS column_name, id, user_id
FROM raw_user WHERE user_id IS NULL
UNION ALL SELECT 'raw_bank', 'id', id, user_id FROM raw_bank WHERE id IS NULL
UNION ALL SELECT 'raw_credit_card', 'id', id, user_id FROM raw_credit_card WHERE id IS NULL
UNION ALL SELECT 'raw_stripe', 'id', id, user_id FROM raw_stripe WHERE id IS NULL
UNION ALL SELECT 'raw_subscription', 'id', id, user_id FROM raw_subscription WHERE id IS NULL
UNION ALL SELECT 'raw_subscription_details', 'id', id, user_id
    FROM raw_subscription_details WHERE id IS NULL
UNION ALL SELECT 'raw_user', 'id', id, user_id FROM raw_user WHERE id IS NULL
