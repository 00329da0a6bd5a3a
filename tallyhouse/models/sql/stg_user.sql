-- uses: profile_versions
SELECT DISTINCT ON (user_id) *
FROM profile_versions
ORDER BY user_id, dt_timestamp DESC NULLS FIRST,
         password NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, username NULLS FIRST,
         email NULLS FIRST, avatar NULLS FIRST, gender NULLS FIRST, phone_number NULLS FIRST,
         social_insurance_number NULLS FIRST, date_of_birth NULLS FIRST, role NULLS FIRST,
         city NULLS FIRST, street_name NULLS FIRST, street_address NULLS FIRST,
         zip_code NULLS FIRST, state NULLS FIRST, country NULLS FIRST,
         lat NULLS FIRST, long NULLS FIRST
