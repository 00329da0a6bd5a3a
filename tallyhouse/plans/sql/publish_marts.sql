-- uses: plan_totals
WITH marts AS (
    SELECT 'top_subscription_plan' AS mart, plan, total_net_revenue AS amount FROM plan_totals
    UNION ALL SELECT 'avg_discount_amount_by_plan', plan, avg_discount_amount FROM plan_totals
)
SELECT 'dev' AS env, 'staging' AS schema_name, 'view' AS kind, * FROM marts
UNION ALL SELECT 'prod', 'finance', 'table', * FROM marts
