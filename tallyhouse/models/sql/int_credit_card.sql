-- uses: stg_credit_card
SELECT * EXCLUDE (user_id) FROM stg_credit_card
