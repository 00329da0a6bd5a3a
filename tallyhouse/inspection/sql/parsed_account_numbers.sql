SELECT id, account_number,
       CASE WHEN regexp_full_match(account_number, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(TRY_CAST(trim(account_number) AS DECIMAL(38, 0)) AS BIGINT)
       END AS parsed
FROM raw_bank
