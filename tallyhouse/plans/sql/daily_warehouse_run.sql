-- uses: synced_subscription as raw_subscription
-- uses: synced_subscription_details as raw_subscription_details
-- uses: plan_totals
SELECT plan, total_net_revenue, avg_discount_amount FROM plan_totals
