-- uses: synced_purchases
WITH stored AS (
    SELECT DISTINCT ON (user_id) *
    FROM raw_subscription
    ORDER BY user_id, dt_current_timestamp DESC, id DESC, plan DESC, status DESC,
             subscription_term DESC
),
billings AS (
    SELECT DISTINCT ON (purchase.record_id)
           if(change.record_id IS NULL, stored.plan, change.plan) AS plan,
           purchase.written_at::DATE AS first_day,
           (round(net, 2) * 100)::HUGEINT AS cents,
           CASE if(change.record_id IS NULL, stored.subscription_term, change.subscription_term)
               WHEN 'Weekly' THEN 7 WHEN 'Monthly' THEN 30 WHEN 'Yearly' THEN 365
               WHEN 'Quinquennal' THEN 1825 WHEN 'Lifetime' THEN 1825 ELSE 1
           END AS days
    FROM synced_purchases AS purchase
    LEFT JOIN feed_subscription AS change
           ON change.user_id = purchase.user_id AND change.written_at <= purchase.written_at
    LEFT JOIN stored ON stored.user_id = purchase.user_id
    WHERE net IS NOT NULL
    ORDER BY purchase.record_id, change.written_at DESC, change.record_id DESC
),
months AS (
    SELECT plan, unnest(generate_series(
        date_trunc('month', min(first_day)), max(first_day + days - 1), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM billings
    GROUP BY plan
),
to_date AS (
    SELECT months.plan, month, sum(cents) AS billed,
           sum(cents * least(last_day(month) - first_day + 1, days) // days) AS earned
    FROM months
    JOIN billings ON billings.plan IS NOT DISTINCT FROM months.plan AND first_day <= last_day(month)
    GROUP BY ALL
)
SELECT plan, month,
       (billed - lag(billed, 1, 0) OVER of_plan) / 100 AS billed,
       (earned - lag(earned, 1, 0) OVER of_plan) / 100 AS recognized,
       (billed - earned) / 100 AS deferred
FROM to_date
WINDOW of_plan AS (PARTITION BY plan ORDER BY month)
