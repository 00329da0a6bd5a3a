-- uses: current_subscription_rows, purchases
WITH cards AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(expiry, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND expiry >= '0001'
                THEN TRY_CAST(expiry AS DATE)
           END AS expiry
    FROM (SELECT user_id, credit_card_expiry_date AS expiry FROM raw_credit_card)
)
SELECT user_id, plan, last_expiry, last_expiry < DATE '2025-04-01' AS expired, net_revenue
FROM current_subscription_rows
JOIN (SELECT user_id, max(expiry) AS last_expiry FROM cards GROUP BY ALL) USING (user_id)
LEFT JOIN (
    SELECT user_id, round(sum(net), 2)::DOUBLE AS net_revenue FROM purchases GROUP BY ALL
) USING (user_id)
WHERE status = 'Active' AND payment_method = 'Credit Card' AND last_expiry < DATE '2025-07-01'
