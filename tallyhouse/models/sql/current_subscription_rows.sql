SELECT DISTINCT ON (user_id) *
FROM raw_subscription
WHERE user_id IS NOT NULL
ORDER BY user_id, dt_current_timestamp DESC NULLS LAST, id DESC NULLS LAST, plan DESC NULLS LAST,
         status DESC NULLS LAST, payment_method DESC NULLS LAST
