WITH judged AS (
    SELECT synced_at::DATE AS sync_date,
           id IS NULL AS "id not_null",
           id IS NOT NULL AND (
               id IN (SELECT id FROM raw_subscription)
               OR row_number() OVER (PARTITION BY id ORDER BY synced_at, record_id) > 1
           ) AS "id unique",
           user_id IS NOT NULL
               AND NOT EXISTS (FROM raw_user WHERE user_id = arrived.user_id)
               AND NOT EXISTS (FROM feed_user WHERE user_id = arrived.user_id)
               AS "user_id relationships",
           plan NOT IN ('Standard', 'Basic', 'Platinum', 'Gold', 'Bronze')
               AS "plan accepted_values",
           status NOT IN ('Active', 'Idle', 'Blocked', 'Cancelled')
               AS "status accepted_values",
           payment_method NOT IN
               ('Google Pay', 'Credit Card', 'Paypal', 'Bitcoins', 'Money Transfer', 'Alipay')
               AS "payment_method accepted_values",
           subscription_term NOT IN ('Weekly', 'Monthly', 'Yearly', 'Lifetime', 'Quinquennal')
               AS "subscription_term accepted_values",
           payment_term NOT IN
               ('Full Subscription', 'Monthly Payment', 'Payment in Advance', 'Pay per Use')
               AS "payment_term accepted_values"
    FROM (SELECT DISTINCT * FROM feed_subscription) AS arrived
)
SELECT sync_date, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       count(*) AS records, count(*) FILTER (fails) AS failures
FROM judged UNPIVOT INCLUDE NULLS (fails FOR name IN (COLUMNS(* EXCLUDE (sync_date))))
GROUP BY ALL
