-- uses: stg_user, int_date
SELECT purchase.id AS transaction_id, user_id, raw_subscription.id AS subscription_id,
       raw_credit_card.id AS credit_card_id, raw_stripe.id AS stripe_id, date_id,
       quantity, revenue, discount_amount, revenue - discount_amount AS net_revenue, rating
FROM raw_subscription_details AS purchase
LEFT JOIN raw_subscription USING (user_id)
LEFT JOIN raw_credit_card USING (user_id)
LEFT JOIN raw_stripe USING (user_id)
LEFT JOIN raw_bank USING (user_id)
LEFT JOIN (SELECT user_id, date_id FROM stg_user JOIN int_date USING (dt_timestamp)) USING (user_id)
