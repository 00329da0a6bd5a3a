SELECT id AS credit_card_id, user_id, credit_card_number, credit_card_expiry_date, credit_card_type
FROM raw_credit_card
