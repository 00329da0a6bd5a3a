-- uses: purchases
SELECT bank_name, credit_card_type, count(*) AS users, sum(part) AS allocated_net
FROM (
    SELECT *, net::DOUBLE / count(*) OVER (PARTITION BY user_id) AS part
    FROM (SELECT user_id, sum(net) AS net FROM purchases WHERE net IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT user_id, bank_name FROM raw_bank) USING (user_id)
    LEFT JOIN (SELECT DISTINCT user_id, credit_card_type FROM raw_credit_card) USING (user_id)
)
GROUP BY ALL
