-- uses: stg_user
SELECT *
    EXCLUDE (city, street_name, street_address, zip_code, state, country, lat, long, dt_timestamp)
FROM stg_user
