-- uses: synced_subscription_details as raw_subscription_details, plan_totals
SELECT * FROM plan_totals
