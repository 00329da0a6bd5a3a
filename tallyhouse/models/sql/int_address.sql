-- uses: stg_user
SELECT md5(concat_ws('-',
           coalesce(city, '_dbt_utils_surrogate_key_null_'),
           coalesce(street_name, '_dbt_utils_surrogate_key_null_'),
           coalesce(zip_code::VARCHAR, '_dbt_utils_surrogate_key_null_'),
           coalesce(lat::VARCHAR::DECIMAL(38, 6)::VARCHAR, '_dbt_utils_surrogate_key_null_'),
           coalesce(long::VARCHAR::DECIMAL(38, 6)::VARCHAR, '_dbt_utils_surrogate_key_null_')
       )) AS address_id,
       city, street_name, street_address, zip_code, state, country, lat, long
FROM stg_user
