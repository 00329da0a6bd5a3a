-- uses: stg_user
SELECT DISTINCT dt_timestamp FROM stg_user
