SELECT user_id, password, first_name, last_name, username, email, avatar, gender, phone_number,
       social_insurance_number, date_of_birth, role, city, street_name, street_address,
       CASE WHEN regexp_full_match(zip_code, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(TRY_CAST(trim(zip_code) AS DECIMAL(38, 0)) AS BIGINT)
       END AS zip_code,
       state, country, lat, lng AS long,
       CASE WHEN dt_current_timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(dt_current_timestamp * 1000000)
       END AS dt_timestamp
FROM raw_user
