-- uses: pairs
SELECT plan, count(*) AS facts, sum(net)::DOUBLE AS total_net_revenue,
       avg(discount_amount::DECIMAL(38, 6)) AS avg_discount_amount
FROM pairs
GROUP BY plan
