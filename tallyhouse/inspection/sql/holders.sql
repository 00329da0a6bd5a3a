-- uses: holdings
SELECT DISTINCT user_id FROM holdings WHERE user_id IS NOT NULL
