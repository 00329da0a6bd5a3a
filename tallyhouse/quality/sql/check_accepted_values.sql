SELECT *, count(*) AS n
FROM (
    SELECT 'raw_credit_card', 'credit_card_type', credit_card_type FROM raw_credit_card
        WHERE credit_card_type NOT IN ('visa', 'mastercard', 'discover', 'diners_club', 'laser')
    UNION ALL SELECT 'raw_stripe', 'token', token FROM raw_stripe
        WHERE token NOT IN ('tok_visa', 'tok_mastercard', 'tok_discover')
    UNION ALL SELECT 'raw_subscription', 'plan', plan FROM raw_subscription
        WHERE plan NOT IN ('Standard', 'Basic', 'Platinum', 'Gold', 'Bronze')
    UNION ALL SELECT 'raw_subscription', 'status', status FROM raw_subscription
        WHERE status NOT IN ('Active', 'Idle', 'Blocked', 'Cancelled')
    UNION ALL SELECT 'raw_subscription', 'payment_method', payment_method FROM raw_subscription
        WHERE payment_method NOT IN
            ('Google Pay', 'Credit Card', 'Paypal', 'Bitcoins', 'Money Transfer', 'Alipay')
    UNION ALL SELECT 'raw_subscription', 'subscription_term', subscription_term
        FROM raw_subscription
        WHERE subscription_term NOT IN ('Weekly', 'Monthly', 'Yearly', 'Lifetime', 'Quinquennal')
    UNION ALL SELECT 'raw_subscription', 'payment_term', payment_term FROM raw_subscription
        WHERE payment_term NOT IN
            ('Full Subscription', 'Monthly Payment', 'Payment in Advance', 'Pay per Use')
    UNION ALL SELECT 'raw_user', 'gender', gender FROM raw_user
        WHERE gender NOT IN ('Male', 'Female', 'Other')
) AS unaccepted (table_name, column_name, value)
GROUP BY ALL
