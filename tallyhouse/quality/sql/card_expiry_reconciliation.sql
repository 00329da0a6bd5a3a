SELECT provider.id AS stripe_id, card.id AS credit_card_id, provider.user_id,
       string_split(credit_card_expiry_date, '-')[1] AS card_year,
       string_split(credit_card_expiry_date, '-')[2] AS card_month,
       CASE WHEN regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '[0-9]{1,2}')
            THEN year || '-' || lpad(month, 2, '0') || '-01'
       END AS stripe_expiry,
       CASE WHEN card.user_id IS NULL THEN 'no_card'
            WHEN stripe_expiry = credit_card_expiry_date THEN 'match'
            ELSE 'mismatch'
       END AS outcome
FROM raw_stripe AS provider
LEFT JOIN raw_credit_card AS card
       ON card.user_id = provider.user_id AND credit_card_number = valid_card
