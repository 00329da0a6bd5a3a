-- uses: current_subscription
WITH priced AS (
    SELECT id, user_id, plan, quantity, round(revenue::DECIMAL(30, 6) * 100)::DOUBLE AS cents
    FROM raw_subscription_details LEFT JOIN current_subscription USING (user_id)
    WHERE revenue IS NOT NULL AND quantity IS NOT NULL
),
centred AS (SELECT *, median(cents) OVER (PARTITION BY plan, quantity) AS middle FROM priced),
spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY plan, quantity) AS deviation
    FROM centred
)
SELECT id, user_id, plan, quantity, cents / 100 AS revenue, middle / 100 AS median_revenue,
       deviation / 100 AS median_deviation
FROM spread
WHERE abs(cents - middle) > 8 * deviation
