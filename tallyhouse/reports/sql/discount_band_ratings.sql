-- uses: current_subscription
SELECT plan, (ceil(discount_amount / 10) * 10)::BIGINT AS band, count(*) AS purchases,
       count(*) FILTER (revenue < discount_amount) / count(*) AS loss_share,
       avg(quantity) AS avg_quantity, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM raw_subscription_details LEFT JOIN current_subscription USING (user_id)
WHERE discount_amount BETWEEN 0 AND 100
GROUP BY ALL
