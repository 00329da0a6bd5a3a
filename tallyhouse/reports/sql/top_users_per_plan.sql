-- uses: purchases, current_subscription
SELECT plan, rank() OVER (PARTITION BY plan ORDER BY net_revenue DESC) AS position,
       user_id, purchases, net_revenue
FROM (
    SELECT user_id, count(*) AS purchases, round(sum(net), 2)::DOUBLE AS net_revenue
    FROM purchases
    WHERE net IS NOT NULL
    GROUP BY ALL
)
JOIN current_subscription USING (user_id)
QUALIFY position <= 10
