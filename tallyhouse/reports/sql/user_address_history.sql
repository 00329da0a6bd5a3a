WITH dated AS (
    SELECT user_id, street_address, city, zip_code, state, country,
           CASE WHEN dt_current_timestamp BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(dt_current_timestamp * 1000000)
           END AS valid_from
    FROM raw_user
),
per_stamp AS (
    SELECT DISTINCT ON (user_id, valid_from) *
    FROM dated
    WHERE user_id IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY user_id, valid_from, street_address NULLS FIRST, city NULLS FIRST,
             zip_code NULLS FIRST, state NULLS FIRST, country NULLS FIRST
),
moves AS (
    SELECT *
    FROM per_stamp
    QUALIFY [street_address, city, zip_code, state, country] IS DISTINCT FROM
        lag([street_address, city, zip_code, state, country])
            OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, row_number() OVER in_time AS version,
       street_address, city, zip_code, state, country,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
