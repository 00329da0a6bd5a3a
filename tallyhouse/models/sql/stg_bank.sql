SELECT id AS bank_id,
       user_id,
       CASE WHEN regexp_full_match(account_number, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(TRY_CAST(trim(account_number) AS DECIMAL(38, 0)) AS BIGINT)
       END AS account_number,
       iban,
       bank_name,
       CASE WHEN regexp_full_match(routing_number, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(TRY_CAST(trim(routing_number) AS DECIMAL(38, 0)) AS BIGINT)
       END AS routing_number,
       swift_bic
FROM raw_bank
