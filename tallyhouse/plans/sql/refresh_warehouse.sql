-- uses: stg_bank, stg_credit_card, stg_stripe, stg_subscription, stg_subscription_details, stg_user
-- uses: int_bank, int_credit_card, int_stripe, int_subscription, int_user, int_address, int_date
-- uses: int_transactions, top_subscription_plan, avg_discount_amount_by_plan
SELECT 'staging' AS layer, 'stg_bank' AS table_name, count(*) AS row_count FROM stg_bank
UNION ALL SELECT 'staging', 'stg_credit_card', count(*) FROM stg_credit_card
UNION ALL SELECT 'staging', 'stg_stripe', count(*) FROM stg_stripe
UNION ALL SELECT 'staging', 'stg_subscription', count(*) FROM stg_subscription
UNION ALL SELECT 'staging', 'stg_subscription_details', count(*) FROM stg_subscription_details
UNION ALL SELECT 'staging', 'stg_user', count(*) FROM stg_user
UNION ALL SELECT 'intermediate', 'int_bank', count(*) FROM int_bank
UNION ALL SELECT 'intermediate', 'int_credit_card', count(*) FROM int_credit_card
UNION ALL SELECT 'intermediate', 'int_stripe', count(*) FROM int_stripe
UNION ALL SELECT 'intermediate', 'int_subscription', count(*) FROM int_subscription
UNION ALL SELECT 'intermediate', 'int_user', count(*) FROM int_user
UNION ALL SELECT 'intermediate', 'int_address', count(*) FROM int_address
UNION ALL SELECT 'intermediate', 'int_date', count(*) FROM int_date
UNION ALL SELECT 'intermediate', 'int_transactions', count(*) FROM int_transactions
UNION ALL SELECT 'finance', 'top_subscription_plan', count(*) FROM top_subscription_plan
UNION ALL SELECT 'finance', 'avg_discount_amount_by_plan', count(*) FROM avg_discount_amount_by_plan
