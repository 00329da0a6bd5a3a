-- uses: purchases
SELECT user_id, net::DOUBLE AS net_revenue, rank() OVER best_first AS position,
       cume_dist() OVER best_first AS user_share,
       (sum(net) OVER best_first)::DOUBLE / (sum(net) OVER ())::DOUBLE AS revenue_share
FROM (SELECT user_id, round(sum(net), 2) AS net FROM purchases GROUP BY ALL)
WHERE user_id IS NOT NULL AND net > 0
WINDOW best_first AS (ORDER BY net DESC)
