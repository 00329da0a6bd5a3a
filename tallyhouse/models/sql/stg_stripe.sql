SELECT id AS stripe_id,
       user_id,
       token,
       CASE WHEN regexp_full_match(ccv, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(TRY_CAST(trim(ccv) AS DECIMAL(38, 0)) AS BIGINT)
       END AS ccv,
       CASE WHEN regexp_full_match(ccv_amex, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(TRY_CAST(trim(ccv_amex) AS DECIMAL(38, 0)) AS BIGINT)
       END AS ccv_amex
FROM raw_stripe
