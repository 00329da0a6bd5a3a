-- uses: stg_bank
SELECT * EXCLUDE (user_id) FROM stg_bank
