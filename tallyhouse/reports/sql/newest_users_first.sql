-- uses: stg_user
SELECT rank() OVER (ORDER BY dt_timestamp DESC NULLS FIRST) AS position, user_id, username,
       dt_timestamp
FROM stg_user
