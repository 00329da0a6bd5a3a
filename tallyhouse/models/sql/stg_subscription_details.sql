SELECT id AS subscription_details_id, user_id, revenue, quantity, discount_amount, rating
FROM raw_subscription_details
