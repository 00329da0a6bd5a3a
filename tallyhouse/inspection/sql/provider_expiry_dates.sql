SELECT id, year, month,
       CASE WHEN regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '[0-9]{1,2}')
            THEN year || '-' || lpad(month, 2, '0') || '-01'
       END AS expiry
FROM raw_stripe
