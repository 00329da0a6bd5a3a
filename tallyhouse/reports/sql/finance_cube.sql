-- uses: pairs
SELECT grouping(plan, status, payment_method)::BIGINT AS rolled_up, plan, status, payment_method,
       count(*) AS facts, count(DISTINCT user_id) AS users, sum(net)::DOUBLE AS total_net_revenue,
       avg(discount_amount::DECIMAL(38, 6)) AS avg_discount_amount, avg(rating) AS avg_rating
FROM pairs
GROUP BY CUBE (plan, status, payment_method)
HAVING count(*) > 0
