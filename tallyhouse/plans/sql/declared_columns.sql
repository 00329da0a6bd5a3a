SELECT 'bank' AS table_name, column_name AS field_name, column_type FROM (DESCRIBE raw_bank)
UNION ALL SELECT 'credit_card', column_name, column_type FROM (DESCRIBE raw_credit_card)
UNION ALL SELECT 'stripe', column_name, column_type FROM (DESCRIBE raw_stripe)
UNION ALL SELECT 'subscription', column_name, column_type FROM (DESCRIBE raw_subscription)
UNION ALL SELECT 'subscription_details', column_name, column_type
    FROM (DESCRIBE raw_subscription_details)
UNION ALL SELECT 'user', column_name, column_type FROM (DESCRIBE raw_user)
