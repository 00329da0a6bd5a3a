-- uses: current_subscription_rows
SELECT user_id, plan, status FROM current_subscription_rows
