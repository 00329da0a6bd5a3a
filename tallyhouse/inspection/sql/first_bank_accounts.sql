-- uses: holders
SELECT user_id,
       (SELECT id FROM raw_bank WHERE user_id = holders.user_id
        ORDER BY dt_current_timestamp NULLS LAST, id NULLS LAST LIMIT 1) AS bank_id
FROM holders
