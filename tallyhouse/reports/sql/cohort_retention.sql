-- uses: subscription_timeline
WITH monthly AS (SELECT *, date_trunc('month', stamp)::DATE AS since FROM subscription_timeline),
months AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly
),
states AS (
    SELECT min(since) AS cohort_month, month, last(status ORDER BY step) AS status
    FROM months JOIN monthly ON since <= month
    GROUP BY user_id, month
)
SELECT cohort_month, month, date_diff('month', cohort_month, month) AS months_since,
       count(*) AS cohort_users, count(*) FILTER (status = 'Active') AS active_users,
       active_users / cohort_users AS retention
FROM states
GROUP BY cohort_month, month
