SELECT *
FROM (
    SELECT 'raw_stripe' AS table_name, 'valid_card' AS column_name, id, user_id, valid_card AS value
        FROM raw_stripe ANTI JOIN raw_credit_card ON valid_card = credit_card_number
    UNION ALL SELECT 'raw_user', 'credit_card_id', id, user_id, credit_card_id::VARCHAR
        FROM raw_user ANTI JOIN raw_credit_card AS parent ON credit_card_id = parent.id
    UNION ALL SELECT 'raw_user', 'subscription_id', id, user_id, subscription_id::VARCHAR
        FROM raw_user ANTI JOIN raw_subscription AS parent ON subscription_id = parent.id
    UNION ALL SELECT 'raw_bank', 'user_id', id, user_id, user_id
        FROM raw_bank ANTI JOIN raw_user USING (user_id)
    UNION ALL SELECT 'raw_credit_card', 'user_id', id, user_id, user_id
        FROM raw_credit_card ANTI JOIN raw_user USING (user_id)
    UNION ALL SELECT 'raw_stripe', 'user_id', id, user_id, user_id
        FROM raw_stripe ANTI JOIN raw_user USING (user_id)
    UNION ALL SELECT 'raw_subscription', 'user_id', id, user_id, user_id
        FROM raw_subscription ANTI JOIN raw_user USING (user_id)
    UNION ALL SELECT 'raw_subscription_details', 'user_id', id, user_id, user_id
        FROM raw_subscription_details ANTI JOIN raw_user USING (user_id)
)
WHERE value IS NOT NULL
