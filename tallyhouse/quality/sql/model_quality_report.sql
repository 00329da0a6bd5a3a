-- uses: int_address, int_bank, int_credit_card, int_date
-- uses: int_stripe, int_subscription, int_transactions, int_user
WITH keys (table_name, column_name, held) AS (
    SELECT 'int_address', 'address_id', list(address_id::VARCHAR) FROM int_address
    UNION ALL SELECT 'int_bank', 'bank_id', list(bank_id::VARCHAR) FROM int_bank
    UNION ALL SELECT 'int_credit_card', 'credit_card_id', list(credit_card_id::VARCHAR)
        FROM int_credit_card
    UNION ALL SELECT 'int_date', 'date_id', list(date_id::VARCHAR) FROM int_date
    UNION ALL SELECT 'int_stripe', 'stripe_id', list(stripe_id::VARCHAR) FROM int_stripe
    UNION ALL SELECT 'int_subscription', 'subscription_id', list(subscription_id::VARCHAR)
        FROM int_subscription
    UNION ALL SELECT 'int_transactions', 'transaction_id', list(transaction_id::VARCHAR)
        FROM int_transactions
    UNION ALL SELECT 'int_user', 'user_id', list(user_id::VARCHAR) FROM int_user
)
SELECT table_name, column_name, 'not_null' AS check_name,
       (SELECT count(*) FROM unnest(held) AS each (value) WHERE value IS NULL) AS failures
FROM keys
UNION ALL
SELECT table_name, column_name, 'unique',
       (SELECT count(value)
        FROM (SELECT value FROM unnest(held) AS each (value) GROUP BY value HAVING count(*) > 1))
FROM keys
