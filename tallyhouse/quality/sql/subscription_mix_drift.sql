WITH sides AS (
    SELECT 'old' AS side, * FROM raw_subscription
    UNION ALL BY NAME SELECT DISTINCT 'new' AS side, * FROM feed_subscription
),
counted AS (
    SELECT column_name, value,
           count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows
    FROM sides UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (plan, status, payment_method, subscription_term, payment_term)
    )
    GROUP BY ALL
),
shares AS (
    SELECT *, old_rows / nullif(sum(old_rows) OVER (PARTITION BY column_name), 0) AS old_share,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY column_name), 0) AS new_share
    FROM counted
)
SELECT *, sum(abs(old_share - new_share)) OVER (PARTITION BY column_name) / 2 AS distance
FROM shares
