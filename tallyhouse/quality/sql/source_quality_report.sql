-- uses: check_not_null, check_unique, check_accepted_values, check_relationships
WITH declared (table_name, check_name, column_names) AS (
    VALUES ('raw_user', 'not_null', ['id', 'user_id']),
           ('raw_user', 'unique', ['user_id']),
           ('raw_user', 'accepted_values', ['gender']),
           ('raw_user', 'relationships', ['credit_card_id', 'subscription_id']),
           ('raw_bank', 'not_null', ['id']),
           ('raw_bank', 'unique', ['id']),
           ('raw_bank', 'relationships', ['user_id']),
           ('raw_credit_card', 'not_null', ['id']),
           ('raw_credit_card', 'unique', ['id']),
           ('raw_credit_card', 'accepted_values', ['credit_card_type']),
           ('raw_credit_card', 'relationships', ['user_id']),
           ('raw_stripe', 'not_null', ['id']),
           ('raw_stripe', 'unique', ['id']),
           ('raw_stripe', 'accepted_values', ['token']),
           ('raw_stripe', 'relationships', ['user_id', 'valid_card']),
           ('raw_subscription', 'not_null', ['id']),
           ('raw_subscription', 'unique', ['id']),
           ('raw_subscription', 'accepted_values',
            ['plan', 'status', 'payment_method', 'subscription_term', 'payment_term']),
           ('raw_subscription', 'relationships', ['user_id']),
           ('raw_subscription_details', 'not_null', ['id']),
           ('raw_subscription_details', 'unique', ['id']),
           ('raw_subscription_details', 'relationships', ['user_id'])
),
violations AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL SELECT table_name, column_name, 'unique' FROM check_unique
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT table_name, column_name, 'relationships' FROM check_relationships
)
SELECT table_name, column_name, check_name, count(violations.check_name) AS failures
FROM (SELECT table_name, unnest(column_names) AS column_name, check_name FROM declared)
LEFT JOIN violations USING (table_name, column_name, check_name)
GROUP BY ALL
