SELECT id, revenue, discount_amount, revenue - discount_amount AS net_revenue
FROM raw_subscription_details
