WITH days AS (
    SELECT synced_at::DATE AS as_of_date FROM feed_subscription
    UNION SELECT synced_at::DATE FROM feed_subscription_details
),
subscriptions AS (
    SELECT as_of_date, id, user_id, plan
    FROM days
    JOIN (FROM raw_subscription UNION ALL BY NAME SELECT DISTINCT * FROM feed_subscription)
      ON coalesce(synced_at::DATE <= as_of_date, true)
),
purchases AS (
    SELECT as_of_date, user_id, revenue::DECIMAL(38, 6) - discount_amount::DECIMAL(38, 6) AS net
    FROM days
    JOIN (
        FROM raw_subscription_details
        UNION ALL BY NAME SELECT DISTINCT * FROM feed_subscription_details
    ) ON coalesce(synced_at::DATE <= as_of_date, true)
)
SELECT purchases.as_of_date, paired.plan, sum(net)::DOUBLE AS total_net_revenue
FROM purchases
LEFT JOIN raw_credit_card USING (user_id)
LEFT JOIN raw_stripe USING (user_id)
LEFT JOIN raw_bank USING (user_id)
JOIN subscriptions AS own USING (as_of_date, user_id)
JOIN subscriptions AS paired ON paired.as_of_date = own.as_of_date AND paired.id = own.id
GROUP BY ALL
