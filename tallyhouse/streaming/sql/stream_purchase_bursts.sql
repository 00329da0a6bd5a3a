-- uses: synced_purchases
WITH marked AS (
    SELECT *, written_at > lag(written_at) OVER in_time + INTERVAL 3 HOUR AS opens
    FROM synced_purchases
    WHERE user_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY written_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY written_at) AS burst
    FROM marked
)
SELECT user_id, min(written_at) AS first_at, max(written_at) AS last_at, count(*) AS purchases,
       round(sum(net), 2)::DOUBLE AS net_revenue
FROM numbered
GROUP BY user_id, burst
HAVING count(*) >= 3
