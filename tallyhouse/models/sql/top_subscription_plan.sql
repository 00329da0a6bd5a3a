-- uses: plan_totals
SELECT plan, total_net_revenue FROM plan_totals
