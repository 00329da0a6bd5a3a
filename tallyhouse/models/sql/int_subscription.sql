-- uses: stg_subscription
SELECT * EXCLUDE (user_id) FROM stg_subscription
