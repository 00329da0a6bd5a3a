SELECT DISTINCT *
FROM (
    SELECT user_id, 'card' AS kind, credit_card_number AS value FROM raw_credit_card
    UNION ALL SELECT user_id, 'iban', iban FROM raw_bank
    UNION ALL SELECT user_id, 'insurance', social_insurance_number FROM raw_user
)
WHERE user_id IS NOT NULL AND value <> ''
