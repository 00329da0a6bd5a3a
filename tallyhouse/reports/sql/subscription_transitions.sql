-- uses: subscription_timeline
SELECT a.plan AS from_plan, a.status AS from_status, b.plan AS to_plan, b.status AS to_status,
       count(*) AS changes, count(DISTINCT a.user_id) AS users,
       avg(date_diff('second', a.stamp, b.stamp)) / 86400 AS avg_days
FROM subscription_timeline AS a
JOIN subscription_timeline AS b ON b.user_id = a.user_id AND b.step = a.step + 1
WHERE a.plan IS DISTINCT FROM b.plan OR a.status IS DISTINCT FROM b.status
GROUP BY ALL
