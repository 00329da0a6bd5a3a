-- uses: synced_user as raw_user, synced_subscription as raw_subscription
-- uses: synced_subscription_details as raw_subscription_details
-- uses: int_transactions
SELECT * FROM int_transactions
