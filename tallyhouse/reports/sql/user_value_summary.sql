-- uses: profile_versions, current_subscription, purchases
SELECT user_id, first_seen, plan, status, coalesce(cards, 0) AS cards,
       coalesce(bank_accounts, 0) AS bank_accounts, coalesce(bought, 0) AS purchases,
       units, net_revenue, avg_rating
FROM (SELECT user_id, min(dt_timestamp) AS first_seen FROM profile_versions GROUP BY ALL)
LEFT JOIN current_subscription USING (user_id)
LEFT JOIN (
    SELECT user_id, count(DISTINCT credit_card_number) AS cards FROM raw_credit_card GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(DISTINCT iban) AS bank_accounts FROM raw_bank GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS bought, sum(quantity)::BIGINT AS units,
           round(sum(net), 2)::DOUBLE AS net_revenue, avg(rating) AS avg_rating
    FROM purchases
    GROUP BY ALL
) USING (user_id)
WHERE user_id IS NOT NULL
