SELECT DISTINCT ON (user_id) user_id, id, credit_card_id, subscription_id,
       CASE WHEN dt_current_timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(dt_current_timestamp * 1000000)
       END AS loaded_at
FROM raw_user
ORDER BY user_id, loaded_at DESC NULLS FIRST,
         id NULLS FIRST, credit_card_id NULLS FIRST, subscription_id NULLS FIRST
