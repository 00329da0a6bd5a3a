-- uses: int_transactions, int_subscription
SELECT * FROM int_transactions JOIN int_subscription USING (subscription_id)
