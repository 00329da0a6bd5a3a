-- uses: plan_totals
SELECT plan, avg_discount_amount FROM plan_totals
