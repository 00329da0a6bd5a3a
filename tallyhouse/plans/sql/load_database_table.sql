SELECT * FROM raw_subscription
