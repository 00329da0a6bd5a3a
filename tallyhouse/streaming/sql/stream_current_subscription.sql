SELECT user_id, record_id, written_at, id AS subscription_id, plan, status, payment_method,
       count(*) OVER (PARTITION BY user_id) AS versions,
       bool_or(status IS NOT DISTINCT FROM 'Cancelled') OVER (PARTITION BY user_id)
           AS ever_cancelled
FROM (SELECT DISTINCT * FROM feed_subscription)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, record_id DESC) = 1
