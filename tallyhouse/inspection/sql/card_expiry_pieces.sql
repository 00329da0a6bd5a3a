SELECT id, credit_card_expiry_date, string_split(credit_card_expiry_date, '-')[1] AS year,
       string_split(credit_card_expiry_date, '-')[2] AS month
FROM raw_credit_card
