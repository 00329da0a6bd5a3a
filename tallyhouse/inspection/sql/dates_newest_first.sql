-- uses: int_date
SELECT * FROM int_date ORDER BY dt_timestamp DESC NULLS FIRST
