SELECT activation.record_id, activation.user_id, plan, activation.written_at,
       count(DISTINCT purchase.record_id) AS purchases,
       min(purchase.written_at) AS first_purchase_at
FROM feed_subscription AS activation
LEFT JOIN feed_subscription_details AS purchase
       ON purchase.user_id = activation.user_id
      AND purchase.written_at >= activation.written_at
      AND purchase.written_at < activation.written_at + INTERVAL 24 HOUR
WHERE status = 'Active'
GROUP BY ALL
