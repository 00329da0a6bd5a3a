-- uses: synced_purchases
WITH priced AS (
    SELECT user_id, written_at::DATE AS day, net FROM synced_purchases WHERE net IS NOT NULL
),
weekly AS (
    SELECT user_id, date_trunc('week', day)::DATE AS week, sum(net) AS net FROM priced GROUP BY ALL
),
compared AS (
    SELECT user_id, week, sum(net) AS net, sum(earlier) AS earlier,
           min(week) OVER (PARTITION BY user_id) AS first_week
    FROM (FROM weekly UNION ALL BY NAME SELECT user_id, week + 7 AS week, net AS earlier FROM weekly)
    GROUP BY user_id, week
)
SELECT week,
       CASE WHEN week <= first_day THEN 'opening'
            WHEN user_id IS NULL THEN 'unattributed'
            WHEN net IS NULL THEN if(week + 7 > last_day, 'pending', 'lapsed')
            WHEN week = first_week AND known IS NULL THEN 'new'
            WHEN earlier IS NULL THEN 'returned'
            WHEN net > earlier THEN 'expanded'
            WHEN net < earlier THEN 'contracted'
            ELSE 'steady'
       END AS movement,
       count(user_id) AS users,
       round(sum(coalesce(net, 0) - coalesce(earlier, 0)), 2)::DOUBLE AS change,
       bool_and(week >= first_day AND week + 7 <= last_day) AS complete
FROM compared
LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM raw_subscription_details) USING (user_id)
JOIN (SELECT min(day) AS first_day, max(day) AS last_day FROM priced) ON week <= last_day
GROUP BY 1, 2
