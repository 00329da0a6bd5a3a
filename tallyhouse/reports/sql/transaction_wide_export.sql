-- uses: pairs, int_date
SELECT transaction_id, user_id, subscription_id, plan, status, payment_method, subscription_term,
       payment_term, quantity, revenue, discount_amount, net_revenue, rating, year, month
FROM pairs LEFT JOIN int_date USING (date_id)
