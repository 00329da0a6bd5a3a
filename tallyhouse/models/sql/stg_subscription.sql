SELECT id AS subscription_id, user_id, plan, status, payment_method, subscription_term, payment_term
FROM raw_subscription
