-- uses: subscription_timeline
WITH days AS (
    SELECT unnest(generate_series(min(stamp)::DATE, max(stamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM subscription_timeline
),
states AS (
    SELECT DISTINCT ON (day, user_id) day, plan, status
    FROM days JOIN subscription_timeline ON stamp::DATE <= day
    ORDER BY day, user_id, step DESC
),
counted AS
    (SELECT day, plan, count(*) AS active_users FROM states WHERE status = 'Active' GROUP BY ALL)
SELECT today.*, today.active_users - coalesce(yesterday.active_users, 0) AS net_change
FROM counted AS today
LEFT JOIN counted AS yesterday
       ON yesterday.plan IS NOT DISTINCT FROM today.plan AND yesterday.day = today.day - 1
