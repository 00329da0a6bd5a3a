-- uses: stg_stripe
SELECT * EXCLUDE (user_id) FROM stg_stripe
