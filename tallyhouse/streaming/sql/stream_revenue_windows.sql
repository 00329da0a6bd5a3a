-- uses: synced_purchases
SELECT time_bucket(INTERVAL 2 HOUR, written_at) AS window_start, count(*) AS purchases,
       sum(quantity)::BIGINT AS units, round(sum(revenue::DECIMAL(38, 6)), 2)::DOUBLE AS revenue,
       round(sum(discount_amount::DECIMAL(38, 6)), 2)::DOUBLE AS discount_amount,
       round(sum(net), 2)::DOUBLE AS net_revenue
FROM synced_purchases
GROUP BY 1
