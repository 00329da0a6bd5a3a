-- uses: current_subscription
SELECT DISTINCT ON (purchase.record_id)
       purchase.record_id, purchase.user_id, purchase.written_at,
       revenue - discount_amount AS net_revenue,
       if(change.record_id IS NULL, stored.plan, change.plan) AS plan,
       if(change.record_id IS NULL, stored.status, change.status) AS status,
       CASE WHEN change.record_id IS NOT NULL THEN 'feed'
            WHEN stored.user_id IS NOT NULL THEN 'raw'
            ELSE 'none'
       END AS origin
FROM feed_subscription_details AS purchase
LEFT JOIN feed_subscription AS change
       ON change.user_id = purchase.user_id AND change.written_at <= purchase.written_at
LEFT JOIN current_subscription AS stored ON stored.user_id = purchase.user_id
ORDER BY purchase.record_id, change.written_at DESC, change.record_id DESC
