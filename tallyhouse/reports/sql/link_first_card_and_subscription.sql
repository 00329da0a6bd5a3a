-- uses: holders
SELECT user_id,
       (SELECT id FROM raw_credit_card WHERE user_id = holders.user_id
        ORDER BY dt_current_timestamp NULLS LAST, id NULLS LAST LIMIT 1) AS credit_card_id,
       (SELECT id FROM raw_subscription WHERE user_id = holders.user_id
        ORDER BY dt_current_timestamp NULLS LAST, id NULLS LAST LIMIT 1) AS subscription_id
FROM holders
